"""Reference text for licence detection: licence names and excerpts from their standard notices."""

from __future__ import annotations

# The names and SPDX identifiers of each licence family.
LICENCE_NAMES = {
    "MIT": ["MIT", "MIT License", "MIT Licence", "Expat License"],
    "BSD": [
        "BSD",
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-Clause BSD License",
        "New BSD License",
    ],
    "ISC": ["ISC", "ISC License"],
    "Apache": [
        "Apache-2.0",
        "Apache License",
        "Apache License 2.0",
        "Apache License, Version 2.0",
    ],
    "MPL": ["MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"],
    "GPL": [
        "GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "GNU GPL",
        "GNU General Public License",
    ],
    "LGPL": [
        "LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
        "GNU LGPL",
        "GNU Lesser General Public License",
    ],
    "AGPL": [
        "AGPL",
        "AGPL-3.0",
        "AGPLv3",
        "GNU AGPL",
        "GNU Affero General Public License",
    ],
    "CC-BY": [
        "CC BY",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
    "proprietary": [],
}

# Templates for common licence declarations, formatted with a licence name.
DECLARATIONS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Excerpts from standard licence notices, by family.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one",
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" {LICENCE_NAMES[family][-1]} as published by the Free Software Foundation, either version 3 of the License, or"
            " (at your option) any later version.",
            f"You should have received a copy of the {LICENCE_NAMES[family][-1]} along with this program.",
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}

# Hard negatives: licences outside the known families, and unrelated sentences with similar vocabulary.
OTHER_LICENCE_NAMES = [
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "Open Government Licence",
    "GNU Free Documentation License",
    "same terms",
    "following conditions",
]
LOOKALIKE_TEXTS = [
    "You need a driving license to rent a car.",
    "The prisoner was released under supervision.",
    "Researchers at MIT published a study.",
    "The Apache web server is running version 2.4.",
    "The museum is open to the general public.",
    "All seats are reserved, and all have the same rights.",
    "The bar is licensed to sell wine.",
    "Please send a copy by mail and cc the team.",
    "Mozilla has released a new version of its browser.",
    "The tools run on BSD and on GNU systems.",
    "Creative Commons is a non-profit organisation.",
    "The ISC meets twice a year.",
    "This work is subject to the terms of the contract.",
]


def get_family_notices(family: str) -> list[str]:
    """Return all declarations and notice excerpts for a licence family."""
    return [
        template.format(name)
        for name in LICENCE_NAMES[family]
        for template in DECLARATIONS
    ] + PASSAGES.get(family, [])


def get_hard_negatives() -> list[str]:
    """Return texts that resemble a licence notice but declare none of the known families."""
    return [
        template.format(name)
        for name in OTHER_LICENCE_NAMES
        for template in DECLARATIONS
    ] + LOOKALIKE_TEXTS * 5
