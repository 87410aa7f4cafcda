"""Standard license notice templates used to train the license classifier."""

UNKNOWN = "unknown"

# Names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "EPL": ("Eclipse Public License", "EPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT License", "MIT-style license", "Expat License"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ),
    UNKNOWN: (
        "Artistic License 2.0",
        "Boost Software License, Version 1.0",
        "European Union Public Licence",
        "GNU Free Documentation License",
        "Microsoft Public License",
        "Open Database License",
        "SIL Open Font License, Version 1.1",
        "same license as the project",
        "zlib License",
    ),
}

# Sentence templates that cite a license by name.
CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Text is available under the {}; additional terms may apply.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
)

# Standard notices for each family, as worded in the license text or by its publisher.
NOTICE_TEXTS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "License: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
    UNKNOWN: (
        "A driving license is required by law, and the general public may obtain one for a fee.",
        "All seats are reserved, and the rights of the public are subject to these conditions.",
        "She studied at MIT and wrote the documentation for version 2.0 of the Apache web server.",
        "The House of Commons published a creative work on the terms of free trade.",
        "Some rights were granted to any person in the domain, with or without permission.",
        "The GNU tools, Mozilla and Eclipse run on BSD; a copy of the source code is available.",
    ),
}
