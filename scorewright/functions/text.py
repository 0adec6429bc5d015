"""Patterns for validating numeric strings.

Casts also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats. None of those is a valid
measurement, so text is matched against these patterns before it is cast.
"""

WHITE_SPACE = " \t\r\n"

# The patterns are unambiguous, which keeps backtracking linear.
INTEGER = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
