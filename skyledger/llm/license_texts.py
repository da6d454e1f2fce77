"""Wordings that state a text's licence, by SPDX identifier where there is one.

``TELLING`` lists phrases that tell a licence from its relatives, such as a version
number. A wording counts as found only where all of its phrases stand unchanged.
"""

from __future__ import annotations

import pkgutil

_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met: Redistributions of source code must retain the above copyright"
    " notice, this list of conditions and the following disclaimer. Redistributions in binary form must"
    " reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by the organization."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)

TEMPLATES = {
    "Apache-2.0 reference": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        " software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR"
        " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License."
    ),
    "MIT reference": "Released under the MIT License",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions: The above copyright notice and this permission notice shall be"
        " included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\","
        " WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
        " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF"
        " CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR"
        " OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": _BSD_2 + _BSD_NAMES,
    "BSD-4-Clause": _BSD_2 + _BSD_ADVERTISING + _BSD_NAMES,
    "AGPL-3.0 network clause": (
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must"
        " prominently offer all users interacting with it remotely through a computer network (if your version"
        " supports such interaction) an opportunity to receive the Corresponding Source of your version"
    ),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "All rights reserved": "All rights reserved",
}

TELLING = {
    "Apache-2.0 reference": ["Apache", "2.0"],
    "Apache-2.0 notice": ["Apache License", "2.0"],
    "MIT reference": ["MIT"],
    "BSD-3-Clause": ["endorse or promote products"],
    "BSD-4-Clause": ["advertising materials", "endorse or promote products"],
    "MPL-2.0 notice": ["Mozilla Public License", "2.0"],
    # The Affero licence has nearly the same text, but another clause 13.
    "GPL-3.0": ["Use with the GNU Affero General Public License"],
    "LGPL-2.0": ["GNU Library General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License"],
}

for _name in ("Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"):
    TEMPLATES[_name] = pkgutil.get_data(__package__, f"full_licenses/{_name}.txt").decode()

for _name, _kind, _version in (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
):
    _title = f"GNU {_kind} Public License"
    _terms = f"you can redistribute it and/or modify it under the terms of the {_title}"
    _publisher = "as published by the Free Software Foundation"
    TEMPLATES |= {
        f"{_name} reference": f"licensed under the {_title}, version {_version}",
        f"{_name}-only notice": f"This program is free software: {_terms} version {_version} {_publisher}.",
        f"{_name}-or-later notice": (
            f"This program is free software: {_terms} {_publisher}, either version {_version} of the License,"
            " or (at your option) any later version."
        ),
    }
    TELLING |= {
        f"{_name} reference": [_title, _version],
        f"{_name}-only notice": [_title, _version],
        f"{_name}-or-later notice": [_title, f"version {_version} of", "any later version"],
    }

for _short, _long in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _name = f"CC-{_short}-{_version}"
        TEMPLATES[f"{_name} reference"] = f"Licensed under CC {_short} {_version}"
        TEMPLATES[f"{_name} notice"] = f"This work is licensed under a Creative Commons {_long} {_version} {_scope} License."
        TELLING[f"{_name} reference"] = [f"CC {_short} {_version}"]
        TELLING[f"{_name} notice"] = [f"{_long} {_version}"]
