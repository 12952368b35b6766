"""Signature rules for licence detection, ordered from strongest to weakest evidence.

Each line has a label, a keyword and a pattern. Patterns match lowercase words joined by single
spaces, so "v2.0" is normalized to "v2 0", and every match must contain the keyword as a word.
Labels use SPDX identifiers where available. The label ``-`` marks text that mentions a licence
without granting it; these matches only suppress other matches.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence signature. When matches partially overlap, the higher ``priority`` one is kept."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Regex fragments shared by multiple rules, keyed by placeholder.
_FRAGMENTS = {
    "<LICENSE>": "licen[cs]e",
    "<V>": "(?:version |ver |v ?)?",
    "<FSF>": "(?:as published by the free software foundation )?(?:either )?",
    "<LATER>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "<FAMILY>": "(?:(?:gnu )?(?:[al]?gpl(?:v[23])?|general public)|mit|bsd|apache|mpl|cc by)",
    "<NC>": "non ?commercial",
    "<ND>": "no ?deriv(?:s|atives|ative works)",
    "<SA>": "share ?alike",
}

_MENTION_RULES = """
- not (?:is |are )?not (?:licen[cs]ed|released|available) under (?:the |an? )?<FAMILY>
- not not (?:covered by|subject to) (?:the |an? )?<FAMILY>
- longer no longer (?:licen[cs]ed|released|available) under (?:the |an? )?<FAMILY>
- compatible compatible with (?:the )?<FAMILY>
- compatible <FAMILY> compatible
- incompatible incompatible with (?:the )?<FAMILY>
- unlike unlike (?:the )?<FAMILY>
- domain not (?:yet )?in the public domain
- domain public domain (?:names?|registry|suffix)
"""

_SPDX_TAG_RULES = """
agpl-3.0 spdx spdx <LICENSE> identifier agpl 3 0(?: only)?
agpl-3.0-or-later spdx spdx <LICENSE> identifier agpl 3 0 or later
apache-2.0 spdx spdx <LICENSE> identifier apache 2 0
bsd-2-clause spdx spdx <LICENSE> identifier bsd 2 clause
bsd-3-clause spdx spdx <LICENSE> identifier bsd 3 clause
bsl-1.0 spdx spdx <LICENSE> identifier bsl 1 0
cc0-1.0 spdx spdx <LICENSE> identifier cc0 1 0
epl-2.0 spdx spdx <LICENSE> identifier epl 2 0
gpl-2.0 spdx spdx <LICENSE> identifier gpl 2 0(?: only)?
gpl-2.0-or-later spdx spdx <LICENSE> identifier gpl 2 0 or later
gpl-3.0 spdx spdx <LICENSE> identifier gpl 3 0(?: only)?
gpl-3.0-or-later spdx spdx <LICENSE> identifier gpl 3 0 or later
isc spdx spdx <LICENSE> identifier isc
lgpl-2.1 spdx spdx <LICENSE> identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later spdx spdx <LICENSE> identifier lgpl 2 1 or later
lgpl-3.0 spdx spdx <LICENSE> identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later spdx spdx <LICENSE> identifier lgpl 3 0 or later
mit spdx spdx <LICENSE> identifier mit
mit-0 spdx spdx <LICENSE> identifier mit 0
mpl-2.0 spdx spdx <LICENSE> identifier mpl 2 0
unlicense spdx spdx <LICENSE> identifier unlicense
zlib spdx spdx <LICENSE> identifier zlib
"""

_LICENSE_TEXT_RULES = """
agpl-3.0 remotely all users interacting with it remotely through a computer network
apache-1.1 apache this product includes software developed by the apache software foundation
apache-2.0 asf licensed to the apache software foundation asf under one or more contributor
apache-2.0 reproduction terms and conditions for use reproduction and distribution
artistic semblance maintains some semblance of artistic control
beerware beer you can buy me a beer in return
bsd redistribution redistribution and use in source and binary forms with or without modification
bsd-3-clause endorse nor the names of (?:its|their) contributors may be used to endorse or promote
bsd-4-clause advertising all advertising materials mentioning features or use of this software
bsl-1.0 organization to any person or organization obtaining a copy of the software
cc0-1.0 waived has waived all copyright and related or neighbou?ring rights
curl distribute permission to use copy modify and distribute this software for any purpose with or
epl accompanying the accompanying program is provided under the terms of this eclipse public
fsfap royalty are permitted in any medium without royalty provided the copyright notice
fsful unlimited the free software foundation gives unlimited permission to copy
gfdl invariant with no invariant sections no front cover texts and no back cover texts
hpnd supporting that copyright notice and this permission notice appear in supporting documentation
ijg jpeg based in part on the work of the independent jpeg group
isc distribute permission to use copy modify and or distribute this software for any purpose
json evil the software shall be used for good not evil
mit hereby permission is hereby granted free of charge to any person obtaining a copy
mit substantial shall be included in all copies or substantial portions of the software
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
ms-pl accompanying this <LICENSE> governs use of the accompanying software
ncsa disclaimers this list of conditions and the following disclaimers
ofl font with reserved font names?
openssl openssl this product includes software developed by the openssl project
postgresql written for any purpose without fee and without a written agreement is hereby granted
proprietary copying unauthori[sz]ed copying of this (?:file|software)(?: via any medium)? is
reserved reproduced no part of this (?:publication|book|work|document|website) may be reproduced
unlicense unencumbered this is free and unencumbered software released into the public domain
zlib misrepresented the origin of this software must not be misrepresented
"""

_URL_RULES = """
agpl-3.0 gnu gnu org licenses agpl(?: 3 0)?
apache-2.0 apache apache org licenses license 2 0
apache-2.0 opensource opensource org licenses? apache 2 0
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
bsl-1.0 boost boost org license 1 0
cc-by creativecommons creativecommons org licenses by
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nc-nd creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-sa creativecommons creativecommons org licenses by sa
cc0-1.0 creativecommons creativecommons org publicdomain zero
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (?:2 0|v20)
gfdl gnu gnu org (?:licenses|copyleft) fdl
gpl gnu gnu org (?:licenses|copyleft) gpl
gpl-2.0 gnu gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
lgpl gnu gnu org (?:licenses lgpl|copyleft lesser)
lgpl-2.1 gnu gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 gnu gnu org licenses lgpl 3 0
mit opensource opensource org licenses? mit(?: license)?
mpl-2.0 mozilla mozilla org (?:en us )?mpl 2 0
odbl-1.0 opendatacommons opendatacommons org licenses odbl
odc-by-1.0 opendatacommons opendatacommons org licenses by
ofl sil scripts sil org ofl
pddl-1.0 opendatacommons opendatacommons org licenses pddl
public-domain creativecommons creativecommons org publicdomain mark
unlicense unlicense unlicense org
wtfpl wtfpl wtfpl net
"""

_EXACT_NAME_RULES = """
0bsd bsd (?:zero clause bsd|bsd zero clause)(?: <LICENSE>)?
afl-2.1 academic academic free <LICENSE> <V>2 1
afl-3.0 academic academic free <LICENSE> (?:afl )?<V>3(?: 0)?
agpl-3.0 affero affero general public <LICENSE> <FSF><V>3(?: 0)?
agpl-3.0 agpl agpl <V>3(?: 0)?
agpl-3.0 agplv3 agplv3
agpl-3.0-or-later affero affero general public <LICENSE> <FSF><V>3(?: 0)? <LATER>
apache-1.1 apache apache (?:software )?<LICENSE> <V>1 1
apache-2.0 apache apache (?:software )?<LICENSE> <V>2(?: 0)?
apache-2.0 apache apache <V>2(?: 0)? licen[cs]ed?|under (?:the )?apache <V>2(?: 0)?
apsl-2.0 apple apple public source <LICENSE> <V>2(?: 0)?
artistic-1.0 artistic artistic <LICENSE> <V>1 0
artistic-2.0 artistic artistic <LICENSE> <V>2(?: 0)?
blueoak-1.0.0 oak blue oak model <LICENSE>
bsd-2-clause bsd (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: <LICENSE>)?
bsd-2-clause freebsd freebsd <LICENSE>
bsd-3-clause bsd (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <LICENSE>)?
bsd-3-clause bsd (?:new|modified|revised) bsd <LICENSE>
bsd-4-clause bsd (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: <LICENSE>)?
bsl-1.0 boost boost software <LICENSE>(?: <V>1 0)?
busl-1.1 business business source <LICENSE>(?: <V>1 1)?
cc-by-nc cc cc by nc
cc-by-nc attribution attribution <NC>
cc-by-nc namensnennung namensnennung nicht ?kommerziell
cc-by-nc commerciale attribution pas d[ ’]utilisation commerciale
cc-by-nc atribución atribución no ?comercial
cc-by-nc-nd cc cc by (?:nc nd|nd nc)
cc-by-nc-nd attribution attribution <NC> <ND>
cc-by-nc-nd namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-nd atribución atribución no ?comercial sin ?derivadas
cc-by-nc-sa cc cc by nc sa
cc-by-nc-sa attribution attribution <NC> <SA>
cc-by-nc-sa namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa atribución atribución no ?comercial compartir ?igual
cc-by-nd cc cc by nd
cc-by-nd attribution attribution <ND>
cc-by-nd namensnennung namensnennung keine ?bearbeitung(?:en)?
cc-by-nd attribution attribution pas de modifications?
cc-by-nd atribución atribución sin ?derivadas
cc-by-sa cc cc by sa
cc-by-sa attribution attribution <SA>
cc-by-sa namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-sa partage attribution partage dans les mêmes conditions
cc-by-sa atribución atribución compartir ?igual
cc0-1.0 cc0 cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 commons creative commons zero
cddl-1.0 distribution common development and distribution <LICENSE> (?:cddl )?<V>1 0
cddl-1.1 distribution common development and distribution <LICENSE> (?:cddl )?<V>1 1
cdla-permissive permissive (?:cdla|community data <LICENSE> agreement) permissive
cdla-sharing sharing (?:cdla|community data <LICENSE> agreement) sharing
cecill-2.1 cecill cecill (?:<LICENSE> )?<V>2 1
cecill-b cecill cecill b
cecill-c cecill cecill c
classpath-exception classpath (?:with|subject to) (?:the )?classpath exception
cpal-1.0 attribution common public attribution <LICENSE>
cpl-1.0 common common public <LICENSE>(?: <V>1 0)?
dl-de-by-2.0 datenlizenz datenlizenz deutschland (?:– )?namensnennung
dl-de-zero-2.0 datenlizenz datenlizenz deutschland (?:– )?zero
ecl-2.0 educational educational community <LICENSE> <V>2(?: 0)?
elastic-2.0 elastic elastic <LICENSE> <V>2(?: 0)?
epl-1.0 eclipse eclipse public <LICENSE> <V>1(?: 0)?
epl-2.0 eclipse eclipse public <LICENSE> <V>2(?: 0)?
etalab-2.0 ouverte licence ouverte (?:open licence )?<V>2 0
eupl-1.1 eupl eupl <V>1 1
eupl-1.2 eupl eupl <V>1 2
gcc-exception gcc gcc runtime library exception
gfdl-1.2 documentation free documentation <LICENSE> <V>1 2
gfdl-1.3 documentation free documentation <LICENSE> <V>1 3
gpl-1.0 general general public <LICENSE> <FSF><V>1(?: 0)?
gpl-2.0 general general public <LICENSE> (?:gpl )?<FSF><V>2(?: 0)?
gpl-2.0 gpl gpl <V>2(?: 0)?
gpl-2.0 gplv2 gplv2
gpl-2.0-or-later general general public <LICENSE> (?:gpl )?<FSF><V>2(?: 0)? <LATER>
gpl-2.0-or-later later gpl ?<V>2(?: 0)? <LATER>
gpl-3.0 general general public <LICENSE> (?:gpl )?<FSF><V>3(?: 0)?
gpl-3.0 gpl gpl <V>3(?: 0)?
gpl-3.0 gplv3 gplv3
gpl-3.0-or-later general general public <LICENSE> (?:gpl )?<FSF><V>3(?: 0)? <LATER>
gpl-3.0-or-later later gpl ?<V>3(?: 0)? <LATER>
lgpl-2.0 library library general public <LICENSE> <FSF><V>2(?: 0)?
lgpl-2.0-or-later library library general public <LICENSE> <FSF><V>2(?: 0)? <LATER>
lgpl-2.1 lesser lesser general public <LICENSE> (?:lgpl )?<FSF><V>2 1
lgpl-2.1 lgpl lgpl <V>2 1
lgpl-2.1 lgplv2 lgplv2 1
lgpl-2.1-or-later lesser lesser general public <LICENSE> <FSF><V>2 1 <LATER>
lgpl-3.0 lesser lesser general public <LICENSE> (?:lgpl )?<FSF><V>3(?: 0)?
lgpl-3.0 lgpl lgpl <V>3(?: 0)?
lgpl-3.0 lgplv3 lgplv3
lgpl-3.0-or-later lesser lesser general public <LICENSE> <FSF><V>3(?: 0)? <LATER>
llvm-exception llvm with llvm exceptions?
lppl-1.3c latex latex project public <LICENSE> (?:either )?<V>1 3c?
mit-0 mit mit (?:no attribution|0 <LICENSE>)
mpl-1.1 mozilla mozilla public <LICENSE> <V>1 1
mpl-2.0 mozilla mozilla public <LICENSE> <V>2(?: 0)?
mpl-2.0 mpl mpl <V>2(?: 0)?
ms-pl microsoft microsoft public <LICENSE>
ms-rl microsoft microsoft reciprocal <LICENSE>
mulanpsl-2.0 mulan mulan (?:psl|permissive software <LICENSE>) <V>2
ncsa ncsa (?:university of illinois )?ncsa open source <LICENSE>
odbl-1.0 database open database <LICENSE>(?: odbl)?
odc-by-1.0 commons open data commons attribution <LICENSE>
ofl-1.1 font open font <LICENSE> <V>1 1
ogl-uk-3.0 government open government <LICENSE> <V>3(?: 0)?
osl-3.0 software open software <LICENSE> (?:osl )?<V>3(?: 0)?
pddl-1.0 dedication public domain dedication and <LICENSE>
php-3.01 php php <LICENSE> <V>3 01|version 3 01 of the php <LICENSE>
polyform-noncommercial polyform polyform <NC>(?: <LICENSE>)?
psf-2.0 python python software foundation <LICENSE>
sspl-1.0 server server side public <LICENSE>
upl-1.0 permissive universal permissive <LICENSE>
zpl-2.1 zope zope public <LICENSE> (?:zpl )?<V>2 1
"""

_FAMILY_NAME_RULES = """
afl academic academic free <LICENSE>
agpl affero affero (?:general public <LICENSE>|gpl)
apache apache apache (?:software )?<LICENSE>
artistic perl (?:under the )?same terms as perl itself|perl artistic <LICENSE>
bsd bsd bsd (?:style )?licen[cs]ed?
cc-by cc cc by
cc-by attribution creative commons attribution
cc-by namensnennung creative commons (?:lizenz )?namensnennung
cc-by commons creative commons (?:atribución|reconocimiento|paternité|attribuzione)
cddl distribution common development and distribution <LICENSE>
cecill cecill <LICENSE> cecill|cecill <LICENSE>
epl eclipse eclipse public <LICENSE>
eupl european european union public <LICENSE>
gfdl documentation gnu free documentation <LICENSE>
gpl general general public license
gpl general general public licence
gpl publique licence publique générale
gpl licencia licencia pública general
isc isc isc licen[cs]ed?
lgpl general (?:lesser|library) general public <LICENSE>
lppl latex latex project public <LICENSE>
mit mit mit licen[cs]ed?|(?:licen[cs]ed|released) under (?:the )?mit
mit mit (?:<LICENSE>|licencia) mit|unter der mit lizenz
mit expat expat <LICENSE>
mpl mozilla mozilla public <LICENSE>
ofl font open font <LICENSE>
ogl government open government <LICENSE>
openrail openrail (?:creativeml |bigscience )?openrail(?: m)?
postgresql postgresql postgresql <LICENSE>
reserved reserved all rights reserved
reserved vorbehalten alle rechte vorbehalten
reserved réservés tous (?:les )?droits réservés
reserved reservados todos (?:los derechos|os direitos) reservados
reserved riservati tutti i diritti (?:sono )?riservati
reserved voorbehouden alle rechten voorbehouden
ruby ruby ruby (?:s )?<LICENSE>
unicode unicode unicode (?:inc )?(?:<LICENSE>|terms of use)
unlicense unlicense the unlicense
vim vim vim <LICENSE>
w3c w3c w3c (?:software (?:and document )?|document )(?:notice and )?<LICENSE>
x11 x11 x11 <LICENSE>
zlib zlib zlib (?:libpng )?<LICENSE>
"""

_HINT_RULES = """
agpl agpl (?:gnu|under(?: the)?) agpl
copyright copyright copyright (?:c |© ?)?(?:19|20)[0-9]{2}
creative-commons commons creative commons (?:<LICENSE>|lizenz)|licen(?:ce|cia) creative commons
creative-commons reserved some rights reserved
gpl gpl (?:gnu|under(?: the)?) gpl|gpl licen[cs]ed?
lgpl lgpl (?:gnu|under(?: the)?) lgpl|lgpl licen[cs]ed?
no-redistribution redistributed may not be (?:[a-z]+ ){0,4}redistributed
no-training training (?:may|must) not be used for (?:ai|machine learning|model) training
non-commercial only for (?:personal (?:and )?)?<NC> (?:use|purposes) only
odbl-1.0 odbl odbl
proprietary proprietary proprietary and confidential|confidential and proprietary
public-domain domain (?:in|into|to) the public domain
public-domain reserved no rights reserved
public-domain gemeinfrei (?:ist|sind) gemeinfrei
public-domain domaine dans le domaine public
public-domain dominio (?:de|en el) dominio público
research-only research for (?:academic )?research (?:use|purposes) only
wtfpl wtfpl wtfpl
"""


def _parse_rules(lines: str, priority: int, confidence: float) -> list[LicenseRule]:
    for placeholder, fragment in _FRAGMENTS.items():
        lines = lines.replace(placeholder, fragment)
    return [
        LicenseRule(
            None if label == "-" else label, keyword, pattern, priority, confidence
        )
        for label, keyword, pattern in (
            line.split(" ", 2) for line in lines.strip().splitlines()
        )
    ]


RULES = (
    *_parse_rules(_MENTION_RULES, priority=7, confidence=0.0),
    *_parse_rules(_SPDX_TAG_RULES, priority=6, confidence=1.0),
    *_parse_rules(_URL_RULES, priority=5, confidence=0.95),
    *_parse_rules(_EXACT_NAME_RULES, priority=4, confidence=0.9),
    *_parse_rules(_LICENSE_TEXT_RULES, priority=3, confidence=0.85),
    *_parse_rules(_FAMILY_NAME_RULES, priority=2, confidence=0.75),
    *_parse_rules(_HINT_RULES, priority=1, confidence=0.5),
)
