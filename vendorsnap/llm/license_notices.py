"""Notices and short texts by which works state their licence, as (SPDX identifier, text).

Double brackets hold up to five words that tell a licence from its relatives: a text without them does not
state it, however much of the rest it has.  Where licences share passages, all of them are listed
whole, so that the right one fits best.
"""

from __future__ import annotations

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_TWO = (
    f"{BSD_OPENING}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    " 3. All [[advertising materials mentioning features]] or use of this software must display the following acknowledgement:"
    " This product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote products]] derived from this"
    " software without specific prior written permission."
)
BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED"
    " TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR"
    " CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF"
    " LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS"
    " SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
BSD_CLAUSES = {"BSD-2-Clause": BSD_TWO, "BSD-3-Clause": f"{BSD_TWO} 3.{BSD_NAMES}", "BSD-4-Clause": f"{BSD_TWO}{BSD_ADVERTISING} 4.{BSD_NAMES}"}

MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
MIT_GRANT = (
    f"{MIT_OPENING} (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
    " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
MIT_CONDITION = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
MIT_DISCLAIMER = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY"
    " CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE"
    " SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
X11_NAMES = (
    " Except as contained in this notice, the name of the X Consortium shall [[not be used in advertising]] or otherwise to promote the sale, use or"
    " other dealings in this Software without prior written authorization from the X Consortium."
)

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", [[provided that the above copyright]] notice and this permission notice appear in all copies."
ISC_DISCLAIMER = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES"
    " WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF"
    " OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

APACHE_HEADER = (
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    " http://www.[[apache.org/licenses/LICENSE]]-2.0"
)
APACHE_DISCLAIMER = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT"
    " WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations"
    " under the License."
)

TEXTS = [
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", f"Licensed under the Apache License, Version 2.0 (the \"License\"); {APACHE_HEADER}{APACHE_DISCLAIMER}"),
    ("Apache-2.0", "Apache License [[Version 2.0]], January 2004"),
    # The opening alone does not say which of the BSD licences it belongs to.
    ("LicenseRef-BSD", BSD_OPENING),
    *BSD_CLAUSES.items(),
    *((license_id, clauses + BSD_DISCLAIMER) for license_id, clauses in BSD_CLAUSES.items()),
    ("MIT", MIT_OPENING),
    ("MIT", MIT_GRANT + MIT_CONDITION),
    ("MIT", MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER),
    ("MIT-0", f"{MIT_GRANT}.{MIT_DISCLAIMER}"),
    ("X11", MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER + X11_NAMES),
    ("ISC", ISC_GRANT + ISC_CONDITION),
    ("ISC", ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER),
    ("0BSD", f"{ISC_GRANT}.{ISC_DISCLAIMER}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, [[v. 2.0]]"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License [[Version 1.1]]"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License [[2.0]]"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License [[v. 2.0]]"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License [[v1.0]]"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, [[Version 1.0]]"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising"
        " from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions",
    ),
]

#: Each version of the GNU licences: identifier, name, version, and the date in its title.
GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]

#: Names that follow "under" in a statement such as "Released under the MIT License".
NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Zlib", "the zlib License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-2-Clause", "the 2-Clause BSD License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"), ("EPL-2.0", "the Eclipse Public License 2.0"),
]

#: Creative Commons: the part of the identifier and of the name that tells the licence.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(license_id: str, name: str, version: str, date: str) -> list[tuple[str, str]]:
    marked = name.replace(" General", " General]]").replace("GNU", "[[GNU")
    by = "as published by the Free Software Foundation"
    later = f"{license_id}-or-later"
    return [
        (later, f"under the terms of the {marked} {by}, either [[version {version}]] of the License, or (at your option) [[any later version]]"),
        (license_id, f"under the terms of the {marked} {by}, [[version {version}]] of the License"),
        (license_id, f"under the terms of the {marked} [[version {version}]] {by}"),
        (license_id, f"{marked} [[Version {version}]], {date}"),
        *((i, f"under {the}{marked}, [[version {version}]]{more}") for the in ("the ", "the terms of the ") for i, more in ((license_id, ""), (later, " [[or later]]"), (later, " or (at your option) [[any later version]]"))),
        *((i, f"{verb} under the {short}{more}") for verb in ("Licensed", "Released", "Distributed") for short in (f"{license_id[:-4]} v{version}", f"{license_id[:-4]} version {version}") for i, more in ((license_id, ""), (later, " or later"))),
    ]


def _creative_commons(version: str, kind: str) -> list[tuple[str, str]]:
    """`kind` is the word after the version, which names where it applies."""
    return [
        pair for code, name in CREATIVE_COMMONS.items() for pair in (
            (f"CC-{code}-{version}", f"licensed under a Creative Commons [[{name} {version}]] {kind} License"),
            (f"CC-{code}-{version}", f"licensed under CC {code} {version}"),
        )
    ]


NOTICES = [
    *TEXTS,
    *((license_id, f"{verb} under {name}") for license_id, name in NAMES for verb in ("Licensed", "Released", "Distributed")),
    *(pair for version in GNU for pair in _gnu(*version)),
    *_creative_commons("4.0", "International"),
    *_creative_commons("3.0", "Unported"),
]
