"""Default catalogue for licence scans: standard texts and one-line licence statements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from veiljoin.storage.tables import create_literal_df

# Maps each SPDX identifier to its licence category and aliases.
NAMES = {
    "MIT": ("permissive", ["MIT"]),
    "ISC": ("permissive", ["ISC"]),
    "Zlib": ("permissive", ["zlib"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache 2.0", "Apache License, Version 2.0"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    ),
    "CC0-1.0": ("public domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public domain", ["Unlicense"]),
    "MPL-2.0": ("copyleft", ["MPL 2.0", "Mozilla Public License, Version 2.0"]),
    "GPL-2.0": (
        "copyleft",
        ["GPL 2", "GNU GPL 2", "GNU General Public License, version 2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GPL 3", "GNU GPL 3", "GNU General Public License, version 3"],
    ),
    "LGPL-2.1": (
        "copyleft",
        ["LGPL 2.1", "GNU Lesser General Public License, version 2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["LGPL 3", "GNU Lesser General Public License, version 3"],
    ),
    "AGPL-3.0": (
        "copyleft",
        ["AGPL 3", "GNU Affero General Public License, version 3"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0 International",
        ],
    ),
    "CC-BY-NC-SA-4.0": ("restricted", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("restricted", ["CC BY-NC-ND 4.0"]),
}
RIGHTS_RESERVED = "All rights reserved."

# Standard texts of short licences, and the standard notices for long ones.
_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

"""
_BSD_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.

"""
_BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEXTS = {
    "MIT": """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "GPL-3.0": """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.""",
    "MPL-2.0": """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The GNU licences share one notice template that varies only by name and version.
_GNU_LICENCES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_NOTICE = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{name} Public License for more details."""
_GNU_COPY = """

You should have received a copy of the GNU {name} Public License along with this {work}; if not, """
_GNU_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
_GNU_ENDINGS = (
    "",
    f"{_GNU_COPY}see <https://www.gnu.org/licenses/>.",
    *(
        f"{_GNU_COPY}write to the Free Software Foundation, Inc., {addr}."
        for addr in _GNU_ADDRESSES
    ),
)
# Matches the start of the appendix after a licence's terms, which copies often omit.
_APPENDIX = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|For more information, please refer to"
)

# The parts of a one-line statement, in order; "{}" is the placeholder for the licence name.
_STATEMENT_PARTS = (
    [
        "",
        *(
            f"This {noun} is"
            for noun in ("work", "file", "project", "software", "content")
        ),
    ],
    ["licensed under", "released under", "distributed under", "available under"],
    ["", "a", "the", "the terms of the"],
    ["{}", "{} License"],
)


def _standard_texts(licence: str) -> Iterator[str]:
    """Yield a licence's standard notices and full text, where available."""
    if licence in TEXTS:
        yield TEXTS[licence]
    if licence in _GNU_LICENCES:
        name, version = _GNU_LICENCES[licence]
        for work, ending in product(("program", "library"), _GNU_ENDINGS):
            yield (_GNU_NOTICE + ending).format(work=work, name=name, version=version)
    if (file := files(__package__) / "licence_texts" / f"{licence}.txt").is_file():
        full_text = file.read_text(encoding="utf-8")
        yield from dict.fromkeys([full_text, _APPENDIX.split(full_text)[0]])


def _generate_text_variants(licence: str, aliases: list[str]) -> Iterator[str]:
    for suffix in ("", "-only", "-or-later") if licence in _GNU_LICENCES else [""]:
        yield f"SPDX-License-Identifier: {licence}{suffix}"
    for name, parts in product(aliases, product(*_STATEMENT_PARTS)):
        yield " ".join(parts).format(name)
    titles = [
        "",
        *(f"{article}{name} License" for name in aliases for article in ("", "The ")),
    ]
    for parts in product(titles, ["", RIGHTS_RESERVED], _standard_texts(licence)):
        yield "\n\n".join(filter(None, parts))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return one row of ``licence``, ``category`` and ``text`` per known text variant."""
    rows = [
        (licence, category, variant)
        for licence, (category, aliases) in NAMES.items()
        for variant in _generate_text_variants(licence, aliases)
    ]
    rows.append(("LicenseRef-All-Rights-Reserved", "restricted", RIGHTS_RESERVED))
    return create_literal_df(
        spark, rows, "licence string, category string, text string"
    )
