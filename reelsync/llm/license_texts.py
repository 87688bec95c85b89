"""Templates for common licences: published texts, file headers and standard one-line notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence identifier and the template text to match.

    In `text`, words in [square brackets] are optional and words in <angle brackets> are placeholders for a name.
    `restricts` marks a licence that already restricts use, so an extra restrictive clause does not count as modifying it.
    """

    license: str
    text: str
    restricts: bool = False


# Every template contains one of these phrases, so the scanner only searches the text around them.
LICENSE_CUE_PATTERN = r"licen[cs]e|rights\W+reserved|redistribution|permission|public\W+domain|creative\W+commons|\bcc\W+by\b|\bcc0\b"

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
}
# Words that identify a specific licence or licence version.
LICENSE_NAME_PATTERN = r"\b(\d+|gnu|general|lesser|library|affero|documentation|apache|mozilla|mit|bsd|isc|later)\b"
# Words that cannot be part of a copyright holder's name.
NON_NAME_WORD_PATTERN = r"\b(no|not|never|only|except|unless|without|may|must|shall)\b"
# A negation shortly before a notice in the same sentence.
NEGATION_PATTERN = r"(\b(not|never|no longer|neither|nor)|n['’]t)(?: +[\w-]+){0,4} +$"
# Phrases that add a condition or an exception to an adjacent notice.
RESTRICTION_PATTERN = r"""
      \b(forbidden|prohibited)\b
    | (?<!\bor\s)\bnon-?commercial\b | \b(no|not\W+for)\W+(commercial|resale|military)\b
    | \bcommercial\W+(\w+\W+){0,3}(not|requires)\b
    | \b(may|must|shall)\W+not\W+
        (be\W+(used|sold|modified|redistributed)|use(?!\W+this\W+file)|sell|modify|redistribute)\b
    | \b(personal|academic|research|educational|evaluation|internal)\W+(use|purposes)\W+only\b
    | \bused\W+for\W+good\b | \bcommons\W+clause\b | \badvertising\W+materials\b
    | \badditional\W+(condition|restriction)s?\b | \b(special|following)\W+exceptions?\b
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <THE AUTHORS OR
COPYRIGHT HOLDERS> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/[or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
[1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
[2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CONDITION = """
[3.] Neither the name of <the copyright holder> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation, either version {version} [of the License], or (at your option) any later version.
"""
_GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CONDITION),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "Apache License, [Version] 2.0"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    *(
        LicenseTemplate(
            f"MPL-{version}", f"Mozilla Public License, [Version] {version}"
        )
        for version in ("1.1", "2.0")
    ),
    *(
        LicenseTemplate(
            license_id, template.format(name=name, version=version, date=date)
        )
        for license_id, name, version, date in _GNU_LICENSES
        for template in (
            _GNU_HEADER,
            "the GNU {name}, version {version}",
            "GNU {name}, Version {version}, {date}",
        )
    ),
    *(
        LicenseTemplate(
            f"GFDL-{version}", f"GNU Free Documentation License, [Version] {version}"
        )
        for version in ("1.1", "1.2", "1.3")
    ),
    *(
        LicenseTemplate(f"CC-{terms}-{version}", template, restricts="NC" in terms)
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for template in (
            f"under CC {terms} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved.", restricts=True),
)
