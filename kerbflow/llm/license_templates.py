"""Text templates for common public licenses and their standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. A match must include all of the ``key_words``."""

    license: str
    key_words: str
    text: str


_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# Identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", "sublicense", _MIT_GRANT + _MIT_DISCLAIMER),
    LicenseTemplate("MIT", "sublicense", _MIT_GRANT),
    LicenseTemplate("MIT", "MIT", "Released under the MIT License"),
    LicenseTemplate("BSD-2-Clause", "binary", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", "endorse", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    LicenseTemplate("ISC", "fee", _ISC_GRANT),
    LicenseTemplate("Apache-2.0", "Apache 2", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "Mozilla 2", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", "unencumbered", _UNLICENSE_GRANT),
    *(
        LicenseTemplate(
            license_id, f"GNU {name} {version}", notice.format(name, version)
        )
        for license_id, name, version in _GNU_LICENSES
        for notice in (
            _GNU_HEADER,
            "Licensed under the GNU {} Public License, version {}",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            f"{name} {version}",
            notice.format(name, version),
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name, notice in (
            (short_name, "Licensed under CC {} {}"),
            (full_name, "Licensed under a Creative Commons {} {}"),
        )
    ),
    LicenseTemplate("CC0-1.0", "CC0", "Licensed under CC0 1.0"),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)
