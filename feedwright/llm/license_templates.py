"""Text templates for detecting common licences, keyed by SPDX identifier.

Templates cover a licence's short notice, its standard header or operative paragraph, and the title of its
full text. ``read_templates`` also loads full texts from a directory, such as the SPDX licence list.
"""

from __future__ import annotations

from pathlib import Path

RIGHTS_RESERVED = "LicenseRef-Proprietary"

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
    "See the GNU {name} for more details."
)
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NAMES = {
    **{
        f"CC-{code}-4.0": f"{name} 4.0 International"
        for code, name in _CREATIVE_COMMONS.items()
    },
    **{
        f"CC-{code}-3.0": f"{name} 3.0 Unported".replace("atives", "s")
        for code, name in _CREATIVE_COMMONS.items()
    },
}
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

LICENSE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": (
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    **{
        key: _GNU_HEADER.format(name=name, version=version)
        for key, (name, version) in _GNU_LICENSES.items()
    },
    **{
        key: f"This work is licensed under a Creative Commons {name} License."
        for key, name in _CREATIVE_COMMONS_NAMES.items()
    },
}

NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "ISC": "Licensed under the ISC License.",
    "MPL-2.0": "Licensed under the Mozilla Public License 2.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    RIGHTS_RESERVED: "Copyright. All rights reserved.",
    **{
        key: f"Licensed under the GNU {name}, version {version}."
        for key, (name, version) in _GNU_LICENSES.items()
    },
    **{
        key: f"Licensed under CC {key[3:-4]} {key[-3:]}."
        for key in _CREATIVE_COMMONS_NAMES
    },
}

TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    **_CREATIVE_COMMONS_NAMES,
}

# Warranty disclaimers that follow the operative paragraph in the full text of the short licences.
_DISCLAIMERS = {
    "MIT": (
        'The Software is provided "as is", without warranty of any kind, express or implied, including but not limited '
        "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall "
        "the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
        "contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other "
        "dealings in the Software."
    ),
    "ISC": (
        'The software is provided "as is" and the author disclaims all warranties with regard to this software '
        "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
        "any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, "
        "data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software."
    ),
    **dict.fromkeys(
        ("BSD-2-Clause", "BSD-3-Clause"),
        'This software is provided by the copyright holders and contributors "as is" and any express or implied '
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
        "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
        "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
        "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence "
        "or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such "
        "damage.",
    ),
}

TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *NOTICES.items(),
    *TITLES.items(),
    *(
        (key, f"{LICENSE_TEXTS[key]} {disclaimer}")
        for key, disclaimer in _DISCLAIMERS.items()
    ),
    *(
        (key, f"SPDX-License-Identifier: {key}")
        for key in NOTICES | LICENSE_TEXTS | TITLES
    ),
)


def read_templates(directory: str | Path) -> list[tuple[str, str]]:
    """Return the built-in templates plus one for each ``<licence>.txt`` file in a local directory."""
    return [
        *TEMPLATES,
        *(
            (file.stem, file.read_text("utf-8"))
            for file in sorted(Path(directory).glob("*.txt"))
        ),
    ]
