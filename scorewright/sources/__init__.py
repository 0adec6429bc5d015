"""Readers that parse tables and text into rows with ``label``, ``features`` and ``status`` columns.

Readers never drop rows. The status is either ``VALID`` or the first validation check the row
failed, and each job decides whether to count, quarantine or report invalid rows.
"""

VALID = "valid"

STATUSES = (
    VALID,
    "valid_signed",
    "blank",
    "comment",
    "header",
    "field_count",
    "bad_id",
    "bad_feature",
    "bad_target",
    "bad_label",
    "bad_pair",
    "bad_index",
)
