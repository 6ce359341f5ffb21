"""Licence notices as templates.

``<<beginOptional>>`` ... ``<<endOptional>>`` encloses wording that may be
missing; ``<<var;match=.{a,b}>>`` stands for a to b words of any kind.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;match=.{1,8}>> (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
    paragraph) <<endOptional>>shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer."""
BSD_BINARY = """ <<beginOptional>>2. <<endOptional>>Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. """
BSD_NAMES = """<<beginOptional>>3. <<endOptional>>Neither the name of <<var;match=.{1,12}>> nor the names of
    <<var;match=.{1,6}>> may be used to endorse or promote products derived from this software without specific prior
    written permission. """
BSD_DISCLAIMER = """This software is provided by <<var;match=.{1,12}>> "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall <<var;match=.{1,12}>> be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services;
    loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in
    contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this
    software, even if advised of the possibility of such damage."""


def _gnu(name: str, version: str) -> str:
    """The notice of a GNU licence, as its text recommends it or in short."""
    return f"""under the <<beginOptional>>terms of the <<endOptional>>GNU {name} Public License<<beginOptional>> as published
        by the Free Software Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version {version}"""


#: Openings of licence texts: a text that has no more of the licence than this lacks mandatory wording.
OPENINGS = {"mit-text": MIT, "isc-text": ISC, "bsd-text": BSD}
TEMPLATES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License");
        you may not use this file except in compliance with the License<<endOptional>>""",
    "gpl-2.0": _gnu("General", "2"),
    "gpl-3.0": _gnu("General", "3"),
    "lgpl-2.0": _gnu("Library General", "2"),
    "lgpl-2.1": _gnu("Lesser General", "2.1"),
    "lgpl-3.0": _gnu("Lesser General", "3"),
    "agpl-3.0": _gnu("Affero General", "3"),
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at <<var;match=.{1,1}>>://mozilla.org/MPL/2.0/.""",
    "cc-by-4.0": "<<beginOptional>>This work is <<endOptional>>licensed under CC BY 4.0",
    "cc-by-nc-4.0": "<<beginOptional>>This work is <<endOptional>>licensed under CC BY-NC 4.0",
    "mit-notice": "Released under the <<beginOptional>>terms of the <<endOptional>>MIT License",
    "mit": MIT + """ The software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
        shall <<var;match=.{1,12}>> be liable for any claim, damages or other liability, whether in an action of contract,
        tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the
        software.""",
    "isc": ISC + """ The software is provided "as is" and <<var;match=.{1,12}>> disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness. In no event shall <<var;match=.{1,12}>>
        be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from
        loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out
        of or in connection with the use or performance of this software.""",
    "bsd-2-clause": BSD + BSD_BINARY + BSD_DISCLAIMER,
    "bsd-3-clause": BSD + BSD_BINARY + BSD_NAMES + BSD_DISCLAIMER,
}
