"""Templates of license notices and headers, and the full texts of licenses, by
SPDX identifier."""

from __future__ import annotations

from importlib.resources import files

#: What notices say around a license's name. All notice templates share these
#: words, so they weigh little and the name decides.
AROUND = "This work is licensed, released, distributed under the terms of the {name}"

#: Names by which notices call a license. A GNU license named without a version
#: may be used by any version.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "0BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL 3", "AGPL 3", "GNU Affero General Public License"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License"],
    "Artistic-1.0-Perl": ["Artistic License 1.0", "same terms as Perl itself"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BlueOak-1.0.0": ["Blue Oak Model License 1.0.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "two-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "three-clause BSD License", "BSD-style license"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0", "CDDL 1.0"],
    "CDDL-1.1": ["Common Development and Distribution License, Version 1.1", "CDDL 1.1"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "EPL 2.0"],
    "EUPL-1.1": ["European Union Public Licence, Version 1.1", "EUPL 1.1"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2", "GFDL 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1", "GNU GPL 1", "GPL 1"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL 3", "GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU LGPL 2", "LGPL 2"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL 3", "LGPL 3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL, Version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "OFL 1.1"],
    "PSF-2.0": ["Python Software Foundation License, Version 2", "PSF License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License, Version 2", "WTFPL"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_long} {_version} International License"]

GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under
the terms of the {name} as published by the Free Software Foundation; either version {version} of
the License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy
of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_NAMES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
#: The headers that licenses ask for in source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
} | {license: GNU_HEADER.format(name=name, version=version) for license, (name, version) in GNU_NAMES.items()}


def header_templates() -> list[tuple[str, str]]:
    """(license, text) of every notice, identifier tag and source header."""
    notices = [(license, AROUND.format(name=name)) for license, names in NAMES.items() for name in names]
    tags = [(license, f"SPDX-License-Identifier: {license}") for license in NAMES if not license.endswith("-or-later")]
    tags += [(license, f"{tag}-{which}") for license, tag in tags if "GPL" in license or "GFDL" in license for which in ("only", "or-later")]
    notices += [(license, AROUND.format(name=f"{name} or later")) for license in GNU_NAMES for name in NAMES[license] if name[-1].isdigit()]
    return notices + tags + list(HEADERS.items()) + text_templates(longest=3000)


def text_templates(longest: int | None = None) -> list[tuple[str, str]]:
    """(license, text) of the full texts, without the lines that name a holder;
    with `longest`, only of those short enough to stand at the head of a file.
    Variants of a text have a name after an underscore."""
    found = [(x.name.removesuffix(".txt").split("_")[0], x.read_text("utf-8")) for x in files("stageflow.llm").joinpath("license_texts").iterdir()]
    return sorted(x for x in found if longest is None or len(x[1]) <= longest)
