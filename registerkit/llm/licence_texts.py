"""Training data for the licence classifier: standard notices and hard negatives."""

# Standard notices, titles and key sentences for each licence family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "This project is distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Library General Public License as published by the Free Software Foundation",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        ' "License"); you may not use this file except in compliance with the License.',
        "Mozilla Public License Version 2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "CC0 1.0 Universal",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Licence grant templates. They are filled with the names below, and with synthetic names to
# generate training examples for the unknown-licence class.
GRANT_TEMPLATES = (
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 2.0.",
    "Licensed under {} 1.0.",
    "Released under the {} License.",
    "This work is licensed under the {} Public License, version 3.",
    "This project is distributed under the terms of the {} licence.",
    "The code is available under a {} license.",
    "Use of this source code is governed by a {} license.",
    "SPDX-License-Identifier: {}",
    "{} License Version 1.0",
)

# Aliases for each licence family, used to fill the grant templates.
LICENCE_NAMES = {
    "MIT": ("MIT",),
    "Apache": ("Apache", "Apache 2.0"),
    "BSD": ("BSD", "BSD 3-Clause"),
    "GPL": ("GPL", "GPLv2", "GPLv3"),
    "LGPL": ("LGPL",),
    "AGPL": ("AGPL",),
    "MPL": ("MPL", "Mozilla"),
    "CC-BY": ("CC BY",),
    "CC-BY-SA": ("CC BY-SA",),
    "CC-BY-NC": ("CC BY-NC",),
    "CC-BY-ND": ("CC BY-ND",),
    "public-domain": ("CC0", "Unlicense"),
}

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She renewed her driving license at the town hall.",
    "The license plate was found under the car, and a licence fee is due.",
    "Researchers at MIT released a new version of the study.",
    "Wir fahren mit der Bahn und kommen mit den Kindern.",
    "The Apache helicopter landed under heavy rain.",
    "All seats are reserved for the general public.",
    "They marched for the rights of all workers.",
    "The restaurant is licensed to serve wine, free of charge to any guest.",
    "A gnu was resting under the tree by the commons.",
    "This work is published by an international foundation.",
    "You can modify this file and run the program from its source code.",
    "He was released under the terms of the agreement.",
    "The domain was sold without permission in version 2.0 of the plan.",
    "Mozilla shipped the software for Linux and BSD.",
)
