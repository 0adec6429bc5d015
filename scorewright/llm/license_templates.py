"""Text templates for detecting common public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text to match, with its license identifier and category."""

    license: str
    category: str
    text: str


# SPDX identifier -> (category, names that follow "under" in a license statement).
NAMED_LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": (
        "permissive",
        ["the BSD 2-Clause License", "the Simplified BSD License"],
    ),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License", "the New BSD License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-1.0-or-later": ("copyleft", ["the GNU General Public License"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, version 1.3"]),
    "CC0-1.0": ("public domain", ["CC0 1.0"]),
    "Unlicense": ("public domain", ["the Unlicense"]),
}

# Creative Commons license code -> (category, full name).
CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Grant clauses and standard notices quoted from the licenses.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for license statements, SPDX tags, notices and "All rights reserved"."""
    licenses = dict(NAMED_LICENSES)
    for code, (category, full_name) in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            names = [
                f"CC {code} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
            licenses[f"CC-{code}-{version}"] = (category, names)

    templates = [
        LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved")
    ]
    for license_id, (category, names) in licenses.items():
        texts = [
            f"{prefix} {name}"
            for name in names
            for prefix in ("under", "under the terms of")
        ]
        texts.append(f"SPDX-License-Identifier: {license_id}")
        if license_id in NOTICES:
            texts.append(NOTICES[license_id])
        templates += [LicenseTemplate(license_id, category, text) for text in texts]
    return templates
