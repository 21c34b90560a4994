"""Templates for licence detection: short notices, standard headers and full licence texts."""

import re
import string
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Keep these short: with "under the terms of", text could match without the name's last word.
_LEAD_INS = ["under", "the terms of"]
_LABELS = ["SPDX-License-Identifier", "License"]
# Maps SPDX identifiers to the licence names commonly used after a lead-in.
_NAMES = {
    "MIT": ["the MIT License", "MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal"],
}
# GNU licence titles and published versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
# Creative Commons licence conditions, combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

# Published licence texts and recommended headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

# Matches the boundary between a long licence's terms and its how-to-apply appendix.
_APPENDIX = re.compile(r"(?<=END OF TERMS AND CONDITIONS)|ADDENDUM:|E(?i:xhibit A) -")


def standard_templates() -> list[Template]:
    """Return templates for common open licences and the "All rights reserved" notice."""
    names = dict(_NAMES)
    templates = [
        Template("All-Rights-Reserved", "All rights reserved"),
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD.format(third_clause="")),
        Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        Template("Zlib", _ZLIB),
        Template("Unlicense", _UNLICENSE),
        Template("Apache-2.0", _APACHE_HEADER),
        Template("MPL-2.0", _MOZILLA_HEADER),
        *_full_text_templates(),
    ]
    for family, (title, versions) in _GNU_LICENSES.items():
        templates += [
            Template(family, f"{lead_in} the {title}") for lead_in in _LEAD_INS
        ]
        for version in versions:
            identifier = f"{family}-{float(version)}"
            names[identifier] = [
                f"the {title}, version {version}",
                f"the {title} v{version}",
            ]
            templates.append(
                Template(identifier, _GNU_HEADER.format(title=title, version=version))
            )
    for kind in _CC_KINDS:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in kind.split("-"))
        for version in _CC_VERSIONS:
            names[f"CC-{kind}-{version}"] = [
                f"CC {kind} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
    for identifier, aliases in names.items():
        for lead_in in _LEAD_INS:
            templates += [Template(identifier, f"{lead_in} {name}") for name in aliases]
        templates += [
            Template(identifier, f"{label}: {identifier}") for label in _LABELS
        ]
    return templates


def load_templates(folder: str) -> list[Template]:
    """Load one template per file in a local folder, named after the file minus any ``.txt``."""
    return _read_templates(Path(folder))


def _read_templates(folder: Traversable) -> list[Template]:
    texts = {
        file.name: file.read_text("utf-8")
        for file in folder.iterdir()
        if file.is_file()
    }
    return [Template(name.removesuffix(".txt"), texts[name]) for name in sorted(texts)]


def _full_text_templates() -> list[Template]:
    """Return templates for the long licences, with and without their appendix.

    These take precedence over matches on licence names mentioned within their text.
    """
    texts = dict(_read_templates(files(__package__) / "license_texts"))
    # The AGPL text is nearly identical to the GPL, so they are distinguished by title.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU(?=\s+General)", "GNU Affero", texts["GPL-3.0"])
    return [
        Template(name, variant.strip(string.whitespace + string.punctuation))
        for name, text in texts.items()
        for variant in dict.fromkeys([text, _APPENDIX.split(text)[0]])
    ]
