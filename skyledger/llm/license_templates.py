"""Wording of common licenses and license notices.

``[...]`` may be left out and ``{n}`` stands for up to n words.
"""

# Short phrases that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_MIT = """
    permission is hereby granted free of charge to any person obtaining a copy of this
    software and associated documentation files [the software] to deal in the software
    without restriction including without limitation the rights to use copy modify merge
    publish distribute sublicense and or sell copies of the software and to permit persons
    to whom the software is furnished to do so subject to the following conditions the above
    copyright notice and this permission notice [including the next paragraph] shall be
    included in all copies or substantial portions of the software """
_MIT_WARRANTY = """
    the software is provided as is without warranty of any kind express or implied including
    but not limited to the warranties of merchantability fitness for a particular purpose and
    noninfringement in no event shall {12} be liable for any claim damages or other liability
    whether in an action of contract tort or otherwise arising from out of or in connection
    with the software or the use or other dealings in the software"""

_ISC = """
    permission to use copy modify and [or] distribute this software for any purpose with or
    without fee is hereby granted """
_ISC_WARRANTY = """
    the software is provided as is and {6} disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness in no event shall
    {6} be liable for any special direct indirect or consequential damages or any damages
    whatsoever resulting from loss of use data or profits whether in an action of contract
    negligence or other tortious action arising out of or in connection with the use or
    performance of this software"""

_BSD = """
    redistribution and use in source and binary forms with or without modification are
    permitted provided that the following conditions are met [1] redistributions of source
    code must retain the above copyright notice this list of conditions and the following
    disclaimer [2] redistributions in binary form must reproduce the above copyright notice
    this list of conditions and the following disclaimer in the documentation and or other
    materials provided with the distribution """
_BSD_ADVERTISING = """
    [3] all advertising materials mentioning features or use of this software must display the
    following acknowledgement this product includes software developed by {16} """
_BSD_WARRANTY = """
    [[3] [4] neither the name of {12} nor the names of {3} contributors may be used to endorse
    or promote products derived from this software without specific prior written permission]
    [[3] [4] the name of {6} may not be used to endorse or promote products derived from this
    software without specific prior written permission]
    this software is provided by {12} as is and any express or implied warranties including but
    not limited to the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental
    special exemplary or consequential damages including but not limited to procurement of
    substitute goods or services loss of use data or profits or business interruption however
    caused and on any theory of liability whether in contract strict liability or tort
    including negligence or otherwise arising in any way out of the use of this software even
    if advised of the possibility of such damage"""


def _gnu(name: str, version: str, date: str) -> list[str]:
    """Notices of a GNU license, and the title of its text."""
    rest = f"the gnu {name} [as published by the free software foundation] [either] version {version}"
    return [f"is free software you can redistribute it and or modify it under the terms of {rest}",
            f"licensed under [the terms of] {rest}",
            f"under the terms of version {version} of the gnu {name}",
            f"gnu {name} version {version} {date}"]


def _creative_commons(name: str, short: str) -> list[str]:
    return [f"licensed under [a] [the] creative commons {name} {version} [international] [unported] [generic] [public] license"
            for version in ("{1} 0", "2 5")] + [f"licensed under [a] [the] [creative commons] {short} {{1}} 0"]


TEMPLATES = {
    "mit": [_MIT + _MIT_WARRANTY],
    "json": [_MIT + "the software shall be used for good not evil" + _MIT_WARRANTY],
    "isc": [_ISC + """provided that the above copyright notice and this permission notice appear in
        all copies""" + _ISC_WARRANTY],
    "0bsd": [_ISC + _ISC_WARRANTY],
    "bsd": [_BSD + _BSD_WARRANTY],
    "bsd-4": [_BSD + _BSD_ADVERTISING + _BSD_WARRANTY],
    "apache-2": ["""
        licensed under the apache license version 2 0 [the license] [you may not use this {2}
        except in compliance with the license]""", "apache license version 2 0 january 2004"],
    "gpl-2": _gnu("general public license", "2", "june 1991"),
    "gpl-3": _gnu("general public license", "3", "29 june 2007"),
    "lgpl-2": _gnu("library general public license", "2", "june 1991"),
    "lgpl-2.1": _gnu("lesser general public license", "2 1", "february 1999"),
    "lgpl-3": _gnu("lesser general public license", "3", "29 june 2007"),
    "agpl-3": _gnu("affero general public license", "3", "19 november 2007"),
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2": ["subject to the terms of the mozilla public license [v] [version] 2 0",
              "licensed under the mozilla public license [v] [version] 2 0"],
    "epl-2": ["under the terms of the eclipse public license [v] [version] 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc-by": _creative_commons("attribution", "cc by"),
    "cc-by-sa": _creative_commons("attribution sharealike", "cc by sa"),
    "cc-by-nd": _creative_commons("attribution noderivatives", "cc by nd"),
    "cc-by-nc": ["""
        licensed under [a] [the] creative commons attribution noncommercial {2} [international]
        license""", *_creative_commons("attribution noncommercial", "cc by nc")],
    "cc-by-nc-sa": _creative_commons("attribution noncommercial sharealike", "cc by nc sa"),
    "cc-by-nc-nd": _creative_commons("attribution noncommercial noderivatives", "cc by nc nd"),
}
