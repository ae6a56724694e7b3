"""Default templates for the license scan."""

# Maps license names to labels. Each occurrence of a name as consecutive words counts as a mention.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    " the Free Software Foundation"
)
_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_LICENSES = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license notice texts, keyed by family and then label. A family groups notices with similar wording.
LICENSE_NOTICES = {
    "gnu": {
        label: [
            _GNU_HEADER.format(name),
            f"under the {name}",
            f"SPDX-License-Identifier: {label}",
        ]
        for label, name in _GNU_LICENSES.items()
    },
    "creative-commons": {
        "cc-by": [
            "Creative Commons Attribution 4.0 International License",
            "Licensed under CC BY 4.0",
        ],
        **{
            label: [label, f"Creative Commons {name}"]
            for label, name in _CREATIVE_COMMONS_LICENSES.items()
        },
    },
    "apache": {
        "apache": [
            "Licensed under the Apache License, Version 2.0",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "SPDX-License-Identifier: Apache",
        ],
    },
    "mit": {
        "mit": [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction',
            "under the MIT License",
            "SPDX-License-Identifier: MIT",
        ],
    },
    "bsd": {
        "bsd": [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
            "under the BSD License",
            "SPDX-License-Identifier: BSD",
        ],
    },
    "isc": {
        "isc": [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted",
            "SPDX-License-Identifier: ISC",
        ],
    },
    "mozilla": {
        "mpl": [
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "under the Mozilla Public License",
            "SPDX-License-Identifier: MPL",
        ],
    },
    "public-domain": {
        "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0"],
        "unlicense": [
            "This is free and unencumbered software released into the public domain"
        ],
    },
    "reserved": {
        "all-rights-reserved": [
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ],
    },
}
