"""Templates for common licenses and license notices, written in ``word_automata`` markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license template: a unique ``name``, the ``label`` assigned to matching texts, and the ``markup`` to match."""

    name: str
    label: str
    markup: str


# Short phrases that identify a license anywhere in a text.
BASE_PHRASES = (
    Template("mit phrase", "mit", "under the MIT license"),
    Template("apache-2 phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSE = '<<var;match="license|licence">>'
_COPYRIGHT = '<<beginOptional>>Copyright <<var;name="years and holders";match=".+">><<endOptional>>'

# Full texts of short licenses and standard headers of long ones, as published by the license stewards.
_MIT = f"""<<beginOptional>><<beginOptional>>The<<endOptional>> MIT License <<beginOptional>>(MIT)<<endOptional>>
<<endOptional>> {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<var;match="NONINFRINGEMENT|NON-INFRINGEMENT">>.
IN NO EVENT SHALL <<var;name="holders";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
Permission to use, copy, modify, <<var;match="and|and/or">> distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holders";match=".+">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
<<var;name="holders";match=".+">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BULLET = '<<var;name="bullet";match=".*";words="1">>'
_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of <<var;name="holders";match=".+">> nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var;name="holders";match=".+">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL <<var;name="holders";match=".+">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = f"""{_COPYRIGHT}
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at <<var;name="address";match=".+">>
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_FULL_TEXTS = (
    Template("mit text", "mit", _MIT),
    Template("isc text", "isc", _ISC),
    Template("bsd-2-clause text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("apache-2 header", "apache-2", _APACHE_HEADER),
)

_UNDER_TERMS_PATTERN = "under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"
_VERSION_2_PATTERN = '<<var;match="version 2|v 2|v2|2.0">>'
_NOTICES = (
    Template("mit notice", "mit", f"{_UNDER_TERMS_PATTERN} MIT {_LICENSE}"),
    Template(
        "apache-2 notice",
        "apache-2",
        f"{_UNDER_TERMS_PATTERN} Apache <<beginOptional>>{_LICENSE}<<endOptional>> {_VERSION_2_PATTERN}",
    ),
    Template(
        "mpl-2 notice", "mpl-2", f"Mozilla Public {_LICENSE}, {_VERSION_2_PATTERN}"
    ),
    Template("cc0 notice", "cc0", '<<var;match="CC0 1.0|Creative Commons Zero">>'),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "reserved rights", "all-rights-reserved", f"{_COPYRIGHT} All rights reserved"
    ),
)


def _build_gnu_notice(family: str, variant: str, version: str) -> Template:
    """Build a template that matches both the one-line notice and the standard header of a GNU license."""
    markup = f"""{_UNDER_TERMS_PATTERN} <<var;match="GNU {variant} General Public License|GNU {family}|{family}">>
    <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
    <<var;match="version {version}|either version {version}|v {version}|v{version}">>"""
    return Template(f"{family}-{version} notice", f"{family}-{version}", markup)


_GNU_NOTICES = (
    _build_gnu_notice("gpl", "", "2"),
    _build_gnu_notice("gpl", "", "3"),
    _build_gnu_notice("lgpl", "Lesser", "2"),
    _build_gnu_notice("lgpl", "Lesser", "3"),
    _build_gnu_notice("agpl", "Affero", "3"),
)

# Creative Commons conditions other than attribution, mapped to their long-form spellings.
_CC_CONDITIONS = {
    "nc": "NonCommercial|Non-Commercial",
    "sa": "ShareAlike|Share-Alike",
    "nd": "NoDerivatives|NoDerivs|No Derivatives",
}


def _build_cc_notice(*conditions: str) -> Template:
    """Build a CC template. Requiring a trailing version or "license" prevents prefix matches on stricter licenses."""
    label = "-".join(["cc-by", *conditions])
    condition_markup = " ".join(
        f'<<var;match="{code}|{_CC_CONDITIONS[code]}">>' for code in conditions
    )
    suffix = '<<var;match="1.0|2.0|2.5|3.0|4.0|license|licence">>'
    return Template(
        f"{label} notice",
        label,
        f'<<var;match="CC BY|Creative Commons Attribution">> {condition_markup} {suffix}',
    )


_CC_NOTICES = tuple(
    _build_cc_notice(*conditions.split())
    for conditions in ("", "sa", "nd", "nc", "nc sa", "nc nd")
)

# SPDX identifiers by label. Creative Commons identifiers are already covered by the notice templates.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}
_SPDX_TAGS = tuple(
    Template(f"{label} tag", label, f"SPDX-License-Identifier: {name}")
    for label, name in _SPDX_IDENTIFIERS.items()
)

STANDARD_TEMPLATES = (
    BASE_PHRASES + _FULL_TEXTS + _NOTICES + _GNU_NOTICES + _CC_NOTICES + _SPDX_TAGS
)
