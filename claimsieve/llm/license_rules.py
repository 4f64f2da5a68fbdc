"""Detection rules for licenses and rights notices, in descending priority order.

Patterns are matched against lowercase tokens joined by single spaces, so ``GPL-2.0`` is normalized
to ``gpl 2 0``. Each pattern starts with a *keyword*, or a parenthesized alternation of keywords,
and is only evaluated where that keyword occurs. Uppercase names are the macros defined below, and
``licens`` also matches the British spelling. The label ``-`` marks a false positive or a negated
notice: it suppresses the matches it covers and is not reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

NO_LABEL = "-"
MAX_WORDS = 48

_PATTERN_MACROS = {
    "BYFSF": "(?:as published by the free software foundation )?(?:either )?",
    "LATER": "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "CCV": "(?: V[1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
    "LIC": "(?:license )?",
    "V": "(?:version |ver |v ?)?",
}

_NEGATION_RULES = """
-                    (not|never) (?:licensed|released|distributed|available) under (?:the |an? )?(?:gnu )?(?:lesser |affero )?(?:general public|[^ ]+)(?: license)?(?: V[0-9](?: [0-9])?)?
-                    longer (?:licensed|released|distributed|available) under (?:the |an? )?(?:gnu )?(?:general public|[^ ]+)(?: license)?(?: V[0-9](?: [0-9])?)?
-                    (incompatible|compatible) with (?:the )?(?:gnu )?(?:[al]?gpl|general public license)(?: ?V[123](?: [01])?)?
-                    (gpl|lgpl|agpl) (?:in)?compatible
-                    public domain (?:name|names|registry|controller)
-                    apache license plates?
-                    copyright (?:act|law|directive|office)(?: of)? [12][0-9]{3}
"""

_EXCEPTION_RULES = """
classpath-exception  classpath exception(?: V2 0)?
llvm-exception       llvm exceptions?
gcc-exception        gcc (?:runtime library )?exception(?: V[23] [01])?
autoconf-exception   autoconf (?:configure script )?exception
bison-exception      bison (?:parser )?exception
font-exception       font (?:embedding )?exception
openssl-exception    openssl (?:linking )?exception
syscall-note         linux syscall note
foss-exception       universal foss exception
commons-clause       commons clause(?: license condition)?
"""

_LICENSE_TEXT_RULES = """
gpl-3.0-or-later     (gnu|general) (?:general )?public license BYFSFV3(?: 0)? LATER
gpl-2.0-or-later     (gnu|general) (?:general )?public license BYFSFV2(?: 0)? LATER
gpl-1.0-or-later     (gnu|general) (?:general )?public license BYFSFV1(?: 0)? LATER
lgpl-3.0-or-later    lesser general public license BYFSFV3(?: 0)? LATER
lgpl-2.1-or-later    lesser general public license BYFSFV2 1 LATER
lgpl-2.0-or-later    library general public license BYFSFV2(?: 0)? LATER
agpl-3.0-or-later    affero general public license BYFSFV3(?: 0)? LATER
gfdl-1.3-or-later    free documentation license V1 3 LATER
gfdl-1.2-or-later    free documentation license V1 2 LATER
gfdl                 invariant sections (?:with )?no front cover texts
mit                  permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
mit                  above copyright notice and this permission notice shall be included in all copies or substantial portions
bsl-1.0              permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1              permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode              permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
isc                  permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided
0bsd                 permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
postgresql           permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
hpnd                 permission to use copy modify and distribute this software and its documentation for any purpose and without fee
x11                  name of the x consortium shall not be used in advertising
bsd-4-clause         advertising materials mentioning features or use of this software must display
bsd-3-clause         neither the names? of GAPnor the names of (?:its|their) contributors may be used to endorse
bsd                  redistribution and use in source and binary forms with or without modification are permitted
zlib                 altered source versions must be plainly marked as such
apache-2.0           licensed to the apache software foundation (?:asf )?under one or more contributor license agreements
mpl-2.0              source code form is subject to the terms of the mozilla public license(?: V2 0)?
unlicense            free and unencumbered software released into the public domain
cc0-1.0              waived all copyright and related or neighbou?ring rights
beerware             stuff is worth it you can buy me a beer in return
json                 software shall be used for good not evil
fsfap                copying and distribution of this file with or without modification are permitted in any medium without royalty
perl                 same terms as (?:perl itself|the perl 5 programming language)
us-government-work   work of the (?:united states|u s|us) (?:federal )?government
no-reproduction      part of this (?:book|publication|document|work|website) may be (?:reproduced|copied)
no-reproduction      (unauthorized|unauthorised) (?:copying|reproduction|distribution|use) GAP(?:is |are )(?:strictly )?(?:prohibited|forbidden)
no-redistribution    not be (?:published broadcast rewritten or )?redistributed
permission-required  (reproduced|copied|distributed|republished) GAPwithout (?:the )?(?:prior |express )*written (?:permission|consent)
personal-use         personal (?:and )?NC use only
non-commercial       (noncommercial|non) (?:commercial )?(?<=commercial )(?:use|purposes) only
research-only        (research|academic|educational) (?:use|purposes) only
no-ai-training       not be used (?:to train|for (?:the )?training(?: of)?) GAP(?:ai|artificial intelligence|machine learning|language models?)
no-text-mining       text and data mining GAP(?:reserved|prohibited|not permitted)
confidential         (proprietary|privileged) and confidential
confidential         confidential and proprietary
"""

_URL_RULES = """
cc-by-nc-nd          creativecommons org licenses by nc ndCCV
cc-by-nc-sa          creativecommons org licenses by nc saCCV
cc-by-nc             creativecommons org licenses by ncCCV
cc-by-nd             creativecommons org licenses by ndCCV
cc-by-sa             creativecommons org licenses by saCCV
cc-by                creativecommons org licenses byCCV
cc0-1.0              creativecommons org publicdomain zero
public-domain        creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0           apache org licenses license 2 0
agpl                 gnu org licenses agpl
lgpl                 gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)(?! [23])
gpl                  gnu org (?:licenses|copyleft) (?:old licenses )?gpl(?! [123])
gfdl                 gnu org (?:licenses|copyleft) fdl
mit                  opensource org licenses? mit
isc                  opensource org licenses? isc
mpl-2.0              mozilla org mpl 2 0
epl-2.0              eclipse org legal epl (?:2 0|v20)
epl-1.0              eclipse org legal epl v10
bsl-1.0              boost org license 1 0
unlicense            unlicense org
ofl                  scripts sil org ofl
odbl-1.0             opendatacommons org licenses odbl
odc-by-1.0           opendatacommons org licenses by
"""

_VERSION_RULES = """
agpl-3.0             affero (?:general public license|gpl) BYFSFV3(?: 0)?
lgpl-3.0             lesser (?:general public license|gpl) BYFSFV3(?: 0)?
lgpl-2.1             lesser (?:general public license|gpl) BYFSFV2 1
lgpl-2.0             library general public license BYFSFV2(?: 0)?
gpl-3.0              (gnu|general) (?:general )?public license BYFSFV3(?: 0)?
gpl-2.0              (gnu|general) (?:general )?public license BYFSFV2(?: 0)?
gpl-1.0              (gnu|general) (?:general )?public license BYFSFV1(?: 0)?
gpl-3.0              version 3 of the gnu general public license
gpl-2.0              version 2 of the gnu general public license
agpl-3.0-or-later    agpl V3(?: 0)? LATER
lgpl-3.0-or-later    lgpl V3(?: 0)? LATER
lgpl-2.1-or-later    lgpl V2 1 LATER
gpl-3.0-or-later     gpl V3(?: 0)? LATER
gpl-2.0-or-later     gpl V2(?: 0)? LATER
gpl-3.0-or-later     (gplv3|gpl3) LATER
gpl-2.0-or-later     (gplv2|gpl2) LATER
agpl-3.0             agpl V3(?: 0)?(?: only)?
lgpl-3.0             lgpl V3(?: 0)?(?: only)?
lgpl-2.1             lgpl V2 1(?: only)?
lgpl-2.0             lgpl V2(?: 0)?(?: only)?
gpl-3.0              gpl V3(?: 0)?(?: only)?
gpl-2.0              gpl V2(?: 0)?(?: only)?
agpl-3.0             (agplv3|agpl3)
lgpl-3.0             (lgplv3|lgpl3)
lgpl-2.1             (lgplv2|lgpl2) 1
gpl-3.0              (gplv3|gpl3)
gpl-2.0              (gplv2|gpl2)
gfdl-1.3             free documentation license V1 3
gfdl-1.2             free documentation license V1 2
apache-2.0           apache (?:software )?(?:license V|version |v ?)2(?: 0)?
apache-2.0           (apache|asl) 2 0(?! [0-9])(?: license)?
apache-1.1           apache (?:software )?LICV1 1
mpl-2.0              mozilla public license V2(?: 0)?
mpl-1.1              mozilla public license V1 1
mpl-2.0              mpl V2(?: 0)?
mpl-1.1              mpl V1 1
epl-2.0              eclipse public license V2(?: 0)?
epl-1.0              eclipse public license V1(?: 0)?
epl-2.0              epl V2 0
epl-1.0              epl V1 0
bsd-3-clause         eclipse distribution license(?: V1 0)?
cddl-1.1             common development and distribution license (?:cddl )?V1 1
cddl-1.0             common development and distribution license (?:cddl )?V1 0
cddl-1.1             cddl V1 1
cddl-1.0             cddl V1 0
eupl-1.2             european union public license (?:eupl )?V1 2
eupl-1.1             european union public license (?:eupl )?V1 1
eupl-1.2             eupl V1 2
eupl-1.1             eupl V1 1
artistic-2.0         artistic LICV2 0
artistic-1.0         artistic LICV1 0
bsd-2-clause-patent  bsd 2 clause (?:plus )?patent(?: license)?
bsd-3-clause-clear   bsd 3 clause clear(?: license)?
bsd-4-clause         bsd (?:4|four) clause(?: license)?
bsd-3-clause         bsd (?:3|three) clause(?: license)?
bsd-2-clause         bsd (?:2|two) clause(?: license)?
bsd-4-clause         (4|four) clause bsd(?: license)?
bsd-3-clause         (3|three) clause bsd(?: license)?
bsd-2-clause         (2|two) clause bsd(?: license)?
bsd-3-clause         (new|revised|modified) bsd license
bsd-2-clause         simplified bsd license
bsd-2-clause         freebsd license
0bsd                 bsd zero clause(?: license)?
0bsd                 0bsd
mit-0                mit (?:0 license|no attribution)
cc-by-nc-nd          cc by nc ndCCV
cc-by-nc-sa          cc by nc saCCV
cc-by-nc             cc by ncCCV
cc-by-nd             cc by ndCCV
cc-by-sa             cc by saCCV
cc-by-nc-nd          creative commons attribution NC NDCCV
cc-by-nc-sa          creative commons attribution NC SACCV
cc-by-nc             creative commons attribution NCCCV
cc-by-nd             creative commons attribution NDCCV
cc-by-sa             creative commons attribution SACCV
cc-by                creative commons attributionCCV
cc-by-nc-nd          attribution NC NDCCV
cc-by-nc-sa          attribution NC SACCV
cc-by-nc             attribution NCCCV
cc-by-nd             attribution NDCCV
cc-by-sa             attribution SACCV
cc-by                cc by V[1-4] [05]
cc0-1.0              cc0 1 0(?: universal)?(?: public domain dedication)?
bsl-1.0              boost software license(?: V1 0)?
busl-1.1             business source license(?: V1 1)?
busl-1.1             busl V1 1
sspl-1.0             server side public license(?: V1(?: 0)?)?
elastic-2.0          elastic license V2(?: 0)?
ofl-1.1              open font license V1 1
ofl-1.1              ofl V1 1
afl-3.0              academic free license (?:afl )?V3 0
osl-3.0              open software license (?:osl )?V3 0
ecl-2.0              educational community license V2 0
apsl-2.0             apple public source license V2 0
cpl-1.0              common public license V1 0
upl-1.0              universal permissive license(?: upl)?(?: V1 0)?
lppl-1.3             latex project public license (?:either )?V1 3[a-c]?
zpl-2.1              zope public license (?:zpl )?V2 1
php-3.01             php license V3 01
cecill-2.1           cecill LICV2 1
cecill-b             cecill b
cecill-c             cecill c
mulanpsl-2.0         mulan (?:psl|permissive software license) V2
blueoak-1.0.0        blue oak model license(?: 1 0 0)?
ogl-uk-3.0           open government license V3(?: 0)?
cdla-permissive      community data license agreement permissive
cdla-sharing         community data license agreement sharing
polyform-nc          polyform NC(?: license)?
"""

_NAME_RULES = """
agpl                 affero (?:general public license|gpl)
lgpl                 (lesser|library) general public license
gpl                  general public license
gpl                  gnu (?:gpl|public license)
gpl                  gpl licensed?
agpl                 agpl
lgpl                 lgpl
gfdl                 free documentation license
gfdl                 gfdl
apache               apache (?:software )?licensed?
mit                  (mit|expat) (?:style )?licensed?
mit                  license (?:identifier )?mit
x11                  x11 license
isc                  isc license
isc                  license (?:identifier )?isc
bsd                  bsd (?:style )?licensed?
zlib                 zlib (?:libpng )?license
mpl                  mozilla public license
epl                  eclipse public license
cddl                 common development and distribution license
eupl                 european union public license
artistic             artistic license(?= version| or| as published)
ofl                  open font license
afl                  academic free license
osl                  open software license
lppl                 latex project public license
ms-pl                microsoft public license
ms-rl                microsoft reciprocal license
ncsa                 ncsa open source license
psf                  python software foundation license
postgresql           postgresql license
openssl              openssl license
unicode              unicode (?:inc )?license
ipl                  ibm public license
cecill               cecill
wtfpl                wtfpl
unlicense            unlicense
beerware             (beerware|beer) (?:ware )?(?<=ware )license
odbl-1.0             open database license
odbl-1.0             odbl
odc-by-1.0           open data commons attribution license
pddl-1.0             public domain dedication and license
ogl                  open government license
openrail             (openrail|creativeml) (?:open ?rail )?m
cc0-1.0              cc0
cc0-1.0              creative commons zero
cc-by                cc by
public-domain        (released|dedicated|placed) (?:in|into|to) the public domain
public-domain        public domain mark
eula                 end user license agreement
reserved             all rights reserved
reserved             alle rechte vorbehalten
reserved             alle rechten voorbehouden
reserved             tous droits r[eéÉ]serv[eéÉ]s
reserved             todos (?:los derechos|os direitos) reservados
reserved             tutti i diritti (?:sono )?riservati
"""

_HINT_RULES = """
some-rights-reserved some rights reserved
creative-commons     creative commons
public-domain        public domain
copyright            copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright            © (?:19|20)[0-9]{2}
dual-licensed        (dual|dually) licensed
open-source          open source license
proprietary          proprietary (?:software )?license
commercial           commercial license
royalty-free         royalty free
"""


@dataclass(frozen=True)
class Rule:
    """A Java regex that matches at most ``MAX_WORDS`` words, with its label and confidence."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The keywords that a match can start with."""
        words = (
            self.pattern.partition(" ")[0]
            .removeprefix("(")
            .removesuffix(")")
            .split("|")
        )
        if not all(re.fullmatch(r"[a-z0-9\x80-\U0010ffff]+", word) for word in words):
            raise ValueError(
                f"A pattern must start with plain lower-case words: {self.pattern}"
            )
        return sorted({*words, *(word.replace("licens", "licenc") for word in words)})

    @property
    def regex(self) -> str:
        """The expanded pattern, anchored to the start of the text and the end of a word."""
        if _min_word_count(_expand_macros(self.pattern)) > MAX_WORDS:
            raise ValueError(
                f"A rule sees only {MAX_WORDS} words, too few for: {self.pattern}"
            )
        return f"^(?:{_expand_macros(self.pattern).replace('licens', 'licen[sc]')})(?![^ ])"


def _min_word_count(pattern: str) -> int:
    """Return a lower bound on words matched, from required spaces outside groups and classes."""
    stripped = re.sub(r"\\.|\[[^\]]*\]|\([^()]*\)| [?*]", "", pattern)
    return pattern.count(" ") + 1 if stripped == pattern else _min_word_count(stripped)


def _expand_macros(pattern: str) -> str:
    return re.sub(
        "|".join(_PATTERN_MACROS),
        lambda match: _expand_macros(_PATTERN_MACROS[match[0]]),
        pattern,
    )


RULES = tuple(
    Rule(*line.split(maxsplit=1), confidence)
    for rule_table, confidence in [
        (_NEGATION_RULES, 0.0),
        (_EXCEPTION_RULES, 0.9),
        (_LICENSE_TEXT_RULES, 0.95),
        (_URL_RULES, 0.95),
        (_VERSION_RULES, 0.9),
        (_NAME_RULES, 0.7),
        (_HINT_RULES, 0.3),
    ]
    for line in rule_table.strip().splitlines()
)
