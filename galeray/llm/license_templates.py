"""Standard notices and characteristic passages used to detect common licenses."""

# Maps each SPDX identifier to public wordings of that license. Text in double brackets distinguishes the license
# from related licenses and other versions, and must match word for word.
TEMPLATES = {
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    "Apache-2.0": (
        "under the [[Apache License, Version 2.0]]",
        "[[Apache License Version 2.0]], January 2004",
        'Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "under the BSD 2-Clause License",
        _BSD := "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
        "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "[[Mozilla Public License Version 2.0]]",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]].",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

# The GNU license templates differ only in name, version and publication date.
TEMPLATES |= {
    spdx_id: (
        f"under the [[GNU {name} Public License, version {version}]]",
        f"[[GNU {name} Public License Version {version}, {published}]]",
        f"you can redistribute it and/or modify it under the terms of the [[GNU {name} Public License]] as published "
        f"by the Free Software Foundation, either [[version {version} of]] the License",
    )
    for spdx_id, name, version, published in (
        ("GPL-2.0", "General", "2", "June 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    )
}

# Creative Commons licenses are combinations of these terms.
_CC_LICENSE_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
TEMPLATES |= {
    f"CC-{terms}-4.0": (
        f"CC {terms} 4.0",
        f"[[Creative Commons {'-'.join(_CC_LICENSE_TERMS[term] for term in terms.split('-'))} 4.0]]",
    )
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}

# Any license can also be declared with an SPDX-License-Identifier tag.
TEMPLATES = {
    spdx_id: (f"[[SPDX-License-Identifier: {spdx_id}]]", *texts)
    for spdx_id, texts in TEMPLATES.items()
}
