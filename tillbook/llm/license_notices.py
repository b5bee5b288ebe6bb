"""License names and notice templates, with their labels, used by ``licenses`` for detection."""

# License names matched wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Terms that distinguish the GNU and Creative Commons license variants.
_GNU = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
# Labels that are also SPDX identifier prefixes.
_SPDX = "agpl apache bsd bsl cc0 epl gfdl gpl isc lgpl mit mpl unlicense zlib".split()

# Additional names, matched as consecutive words. The longest match at a position takes precedence.
NAMES = {
    "All rights reserved": "all-rights-reserved",
    "Boost Software License": "bsl",
    "BSD License": "bsd",
    "CC0 1.0": "cc0",
    "Eclipse Public License": "epl",
    "GNU Free Documentation License": "gfdl",
    "ISC License": "isc",
    "Mozilla Public License": "mpl",
    **{f"GNU {variant} Public License": label for label, variant in _GNU.items()},
    **{
        f"Creative Commons {terms}": label for label, terms in _CREATIVE_COMMONS.items()
    },
    **{label: label for label in _CREATIVE_COMMONS},
    **{f"SPDX-License-Identifier: {label}": label for label in _SPDX},
}

# The license grant paragraph of each standard notice. The name of the work is omitted, as is the
# version number where the wording is otherwise identical across versions.
TEMPLATES = (
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    (
        "bsl",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license (the "
        '"Software") to use, reproduce, display, distribute, execute, and transmit the Software, '
        "and to prepare derivative works of the Software, and to permit third-parties to whom the "
        "Software is furnished to do so, all subject to the following:",
    ),
    (
        "cc0",
        "To the extent possible under law, has waived all copyright and related or neighboring "
        "rights to this work.",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License which is available at",
    ),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version or any later version published by the Free "
        "Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover "
        "Texts.",
    ),
    *(
        (
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant} Public License as published by the Free Software Foundation, either version "
            "of the License, or (at your option) any later version.",
        )
        for label, variant in _GNU.items()
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions:",
    ),
)
