"""Licence notices and texts to look for: licence id, terms and text.

Names, years and addresses that change from copy to copy are left out.
"""

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

#: Creative Commons licences: short name, long name and terms.
_CREATIVE_COMMONS = [
    ("BY", "Attribution", "attribution"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
]

#: GNU licences whose notices differ in a word or two: id, name and versions.
_GNU = [
    ("GPL", "General Public License", ["2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

TEMPLATES = [
    ("All rights reserved", "proprietary", "All rights reserved."),
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Licensed under the MIT License."),
    (
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software. " + _WARRANTY,
    ),
    (
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    (
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    *[
        (f"{short}-{version if '.' in version else version + '.0'}", "copyleft", f"This work is licensed under the GNU {name}, version {version}.")
        for short, name, versions in _GNU
        for version in versions
    ],
    *[
        (
            short,
            "copyleft",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for short, name, versions in _GNU
        for version in versions
        for work in ("program", "library")
    ],
    (
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    *[(f"CC-{short}-4.0", terms, f"Licensed under CC {short} 4.0.") for short, _, terms in _CREATIVE_COMMONS],
    *[
        (f"CC-{short}-4.0", terms, f"This work is licensed under a Creative Commons {name} 4.0 International License.")
        for short, name, terms in _CREATIVE_COMMONS
    ],
    ("CC0-1.0", "public domain", "Licensed under CC0 1.0."),
    ("CC0-1.0", "public domain", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", "public domain", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    (
        "CC0-1.0",
        "public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("Unlicense", "public domain", "This is free and unencumbered software released into the public domain."),
]
