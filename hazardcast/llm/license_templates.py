"""Public license texts and notices used for license detection, labeled by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license.

    ``required`` lists the template words that every match must contain. For example, matching four
    words of "Released under the MIT License" is meaningless if the missing word is "MIT".
    """

    license: str
    text: str
    required: str = ""


_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
"""

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.
"""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version.
"""

# License family, the qualifier that distinguishes it from the plain GPL, and version.
_GNU_LICENSES = (
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
)

# Creative Commons license conditions and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_gnu_templates(
    family: str, qualifier: str, version: str
) -> list[LicenseTemplate]:
    spdx_id = f"{family}-{float(version)}"
    name = f"GNU {qualifier} General Public License"
    return [
        LicenseTemplate(
            spdx_id,
            text.format(name=name, version=version),
            f"GNU {qualifier} {version}",
        )
        for text in (_GNU_HEADER, "licensed under the {name}, version {version}")
    ]


def _build_cc_templates(code: str) -> list[LicenseTemplate]:
    spdx_id = f"CC-{code}-4.0"
    terms = " ".join(_CC_TERMS[term] for term in code.split("-"))
    return [
        LicenseTemplate(spdx_id, f"under CC {code} 4.0", f"CC {code} 4.0"),
        LicenseTemplate(
            spdx_id, f"Creative Commons {terms} 4.0 International", f"{terms} 4.0"
        ),
    ]


TEMPLATES = (
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_DISCLAIMER),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "Released under the MIT License", "under MIT"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        "endorse",
    ),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache License, Version 2.0, January 2004", "Apache 2004"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    *(
        template
        for variant in _GNU_LICENSES
        for template in _build_gnu_templates(*variant)
    ),
    *(template for code in _CC_LICENSES for template in _build_cc_templates(code)),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
