"""Notice templates for common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice's ``text`` and the required ``marker`` words that distinguish it from similar licenses."""

    label: str
    marker: str
    text: str


# Phrases that explicitly name a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard license headers and common one-line notices.
TEMPLATES = (
    Template("mit", "MIT License", "Released under the MIT License."),
    Template(
        "mit",
        "hereby granted",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache-2", "Apache License", "Licensed under the Apache License, Version 2.0."
    ),
    Template(
        "apache-2",
        "Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl-2",
        "Mozilla Public",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "unencumbered software",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(label, name, notice.format(name))
        for label, name in (
            ("gpl", "GNU General"),
            ("lgpl", "GNU Lesser General"),
            ("agpl", "GNU Affero General"),
        )
        for notice in (
            "licensed under the {} Public License",
            "is free software: you can redistribute it and/or modify it under the terms of the {} Public License as "
            "published by the Free Software Foundation",
        )
    ),
    *(
        template
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for template in (
            Template(f"cc-{short.lower()}", f"CC {short} 4", f"under CC {short} 4.0"),
            Template(
                f"cc-{short.lower()}",
                f"Commons {long} 4",
                f"Creative Commons {long} 4.0 International",
            ),
        )
    ),
    Template("cc0", "CC0 1.0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "rights reserved", "All rights reserved."),
    *(
        Template(
            identifier.lower(),
            f"Identifier: {identifier}",
            f"SPDX-License-Identifier: {identifier}",
        )
        for identifier in (
            "MIT",
            "Apache-2",
            "BSD",
            "ISC",
            "MPL-2",
            "Unlicense",
            "GPL",
            "LGPL",
            "AGPL",
            "CC0",
        )
    ),
)
