"""Built-in licence texts, digests and aliases, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

# The full texts of short licences, and the standard headers of long ones.
FULL_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
The software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of
this software.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.""",
}

# Variants that differ from a text above by one substitution: (licence, base licence, old substring, new substring).
_TEXT_VARIANTS = (
    ("ISC", "ISC", "and/or distribute", "and distribute"),
    (
        "MIT",
        "MIT",
        "this permission notice",
        "this permission notice (including the next paragraph)",
    ),
    (
        "0BSD",
        "ISC",
        ", provided that the above copyright notice and this permission notice appear in all copies",
        "",
    ),
)

# Prefix, length and SHA-256 of the canonical forms of long licences, from running ``compute_canonical_digests`` on the
# texts that Debian ships: the full text, then with the appendix, closing line and heading successively removed.
DIGESTS = [
    (
        "Apache-2.0",
        "apachelicens",
        8277,
        "cb3fccef5e9104de44a4776a1ba44a6cbe322f4da37d0082142ad9791ab751b5",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        7432,
        "e801bfaaebbeff6ff08c7523eb45f9384b88fa8f7ad1e0a0d695b120efc460a3",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        7409,
        "84c24b0f9bcc682a6aba27280c8ac409db43da67aa3760bb4e88c8bd0eef2b44",
    ),
    (
        "Apache-2.0",
        "termsandcond",
        7352,
        "b2195b32cb5f181681b9c4f92c1b6303522d6289e537a9264f1d56c1444c42a2",
    ),
    (
        "Artistic-1.0-Perl",
        "theartisticl",
        4840,
        "072bf4c90ccc93c1f11a7e3286c57d8cf392ea99942ddb3816c299cfebbc6100",
    ),
    (
        "CC0-1.0",
        "creativecomm",
        5601,
        "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    ),
    (
        "GFDL-1.2",
        "gnufreedocum",
        16252,
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    (
        "GFDL-1.3",
        "gnufreedocum",
        18268,
        "01ec3873ddc8f40c2b3117d3ffe2de0cab035e8aaaa7c2313b9227e86969239b",
    ),
    (
        "GPL-1.0",
        "gnugeneralpu",
        9658,
        "f3504beff68833795d39d3ae567dc5fb837e029187625d2b9420cb58e9482673",
    ),
    (
        "GPL-1.0",
        "gnugeneralpu",
        7762,
        "f060d49225f9de086465d6190a25e10057726ac7b1ece14226f1f81861561950",
    ),
    (
        "GPL-1.0",
        "gnugeneralpu",
        7739,
        "f7eb15fd3a2bf1e9d4b2cb4eb8e204bdd7da302abefbd4345ae46849b13cccc2",
    ),
    (
        "GPL-1.0",
        "preamblethel",
        7556,
        "b0cafea132ee1becc7a3df4df077152c71d4c55efdd1a4a4887ff26ca9518769",
    ),
    (
        "GPL-2.0",
        "gnugeneralpu",
        14098,
        "8b8e7ef13710ad17203db67bb47564910c016b7b9a732ffb0492f11ad20a289b",
    ),
    (
        "GPL-2.0",
        "gnugeneralpu",
        11963,
        "dcb306b3ee089165b9e78604b0a9b34046f3ba7b2c604111ad60247a233165f3",
    ),
    (
        "GPL-2.0",
        "gnugeneralpu",
        11940,
        "31e54dbd83ead3c8956ed3772a008e99c68d4f8844751028c1c5094234228375",
    ),
    (
        "GPL-2.0",
        "preamblethel",
        11757,
        "a25176e7305b37dc2162b761630271dedb60f73ed95a37eb29ca5bf948519643",
    ),
    (
        "GPL-3.0",
        "gnugeneralpu",
        27668,
        "c930703126d093d8327d80e2312d2b55f43767e5237dd5e9ba32a7a403e70781",
    ),
    (
        "GPL-3.0",
        "gnugeneralpu",
        25701,
        "da75c2ee4018ad2ad57e05de1689a407c3cdbf337eaaccb928d64b57d0a8032e",
    ),
    (
        "GPL-3.0",
        "gnugeneralpu",
        25678,
        "f2dc03230445a9df01c582c58c6fae7da36f38db4d98c5c704901d1b12aa3be3",
    ),
    (
        "GPL-3.0",
        "preambletheg",
        25539,
        "99219151fdf7b2d3e4438253d665ce9465c2d156bddee15562c36c1b04412e37",
    ),
    (
        "LGPL-2.0",
        "gnulibraryge",
        19904,
        "708f4e8544e32c73e68a9e25c1b6477cc80f05c6caf51196151a995f4a02f51f",
    ),
    (
        "LGPL-2.0",
        "gnulibraryge",
        18388,
        "1763802a192d64b74b8c99bf0e46b4cb58d7da70fb89e97290e80a1f0e6b29ce",
    ),
    (
        "LGPL-2.0",
        "gnulibraryge",
        18365,
        "0a1fad97805dcfe3373a424386da9c6bbf8e1fa3f87323294f40a1800d903572",
    ),
    (
        "LGPL-2.0",
        "preamblethel",
        18077,
        "03f72b9446a0d15cd156f6fa21891f3d138bda67cbae87a6f3f07a916403fc51",
    ),
    (
        "LGPL-2.1",
        "gnulessergen",
        20790,
        "cdfd1455dd9b10765ebfe0255b27934cc0f5be733f8481663990fde6bf41aeaf",
    ),
    (
        "LGPL-2.1",
        "gnulessergen",
        19276,
        "dbf51bdbd3eaff1ed2f989d93e6877abd7ec3c6f9873ad3188904cfaf73ad576",
    ),
    (
        "LGPL-2.1",
        "gnulessergen",
        19253,
        "589afa04f669703a638a127c3215fcaf7c4bd99c45e8c495d4d1f7b37cf1b18a",
    ),
    (
        "LGPL-2.1",
        "preamblethel",
        18931,
        "6578f6623f0d714f8551925400a36397b1e6b393ef649f6e948ad9917497f2ba",
    ),
    (
        "LGPL-3.0",
        "gnulessergen",
        5865,
        "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    ),
    (
        "MPL-1.1",
        "mozillapubli",
        18646,
        "ccd5837292b79ff83545dca7f510a4314ddee5d86fc1e5147dcae1e84cf65b17",
    ),
    (
        "MPL-2.0",
        "mozillapubli",
        11908,
        "3d40a58052d90b39ceea1d2a7c264e83512bbcfc419191c023837de67ec868f9",
    ),
]

# The standard GNU header template, its possible endings, and the name and version of each licence.
_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version. This {work} is distributed in the hope that it will be useful, but without any warranty; without even the
implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details."""
_GNU_ENDINGS = (
    "",
    "You should have received a copy of the {name} along with this {work}. If not, see <http://www.gnu.org/licenses/>.",
)
_GNU_LICENCES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Aliases used for each licence in prose, in addition to its SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD"],
    "BSD-3-Clause": ["New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The parts of a one-line notice, such as "This work is licensed under the MIT License".
_NOTICE_SUBJECTS = "", "This work is", "This project is", "This software is"
_NOTICE_VERBS = "licensed", "released", "distributed"
_NOTICE_ARTICLES = "", "the"
_NOTICE_ENDINGS = "", "License"


def iter_builtin_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, text)`` for every full text (with and without a title), header and one-line notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    variants = [
        (licence, FULL_TEXTS[base].replace(old, new))
        for licence, base, old, new in _TEXT_VARIANTS
    ]
    for licence, text in *FULL_TEXTS.items(), *variants:
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n{text}"
    for licence, (name, version) in _GNU_LICENCES.items():
        for work, ending in product(["program", "library"], _GNU_ENDINGS):
            yield licence, f"{_GNU_HEADER} {ending}".format(
                work=work, name=name, version=version
            )
    for licence, aliases in NAMES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for parts in product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            ["under"],
            _NOTICE_ARTICLES,
            [licence, *aliases],
            _NOTICE_ENDINGS,
        ):
            yield licence, " ".join(parts)
