"""License signature rules, matched on lower-case words joined by single spaces.

A version such as 2.0 is two words there: "2 0". Each line of a table below is

    label | keyword | pattern

and a rule is tried only on texts in which words begin with its keyword, so
everything that its pattern matches has to contain the keyword. ``{v}`` stands
for every version of the family, written into the label as well.
"""

from __future__ import annotations

# Rank of a rule kind when detections overlap, and its share of certainty.
NOTICE, VERSIONED, NAMED = (3, 1.0), (2, 0.9), (1, 0.6)

# Sentences that only a license grant or license text contains.
NOTICES = """
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | mit license | (?:licensed|released|distributed|available) under the (?:terms of the )?mit license
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse or promote | neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd | bsd | (?:licensed|released|distributed|available) under (?:the|a) (?:terms of the )?(?:new |simplified |modified )?bsd(?: style)? license
apache-2.0 | apache license | licensed under the apache license version 2 0
apache | apache license | (?:licensed|released|distributed|available) under the (?:terms of the )?apache license
apache-2.0 | apache org licenses | (?:www )?apache org licenses license 2 0
gpl-2.0-or-later | general public license | gnu general public license .{1,90}? either version 2 of the license or at your option any later version
gpl-3.0-or-later | general public license | gnu general public license .{1,90}? either version 3 of the license or at your option any later version
gpl | general public license | licensed under the (?:terms of the )?gnu general public license
gpl | free software | this program is free software you can redistribute it and or modify it
lgpl | free software | this library is free software you can redistribute it and or modify it
lgpl | general public license | licensed under the (?:terms of the )?gnu (?:lesser|library) general public license
agpl | general public license | licensed under the (?:terms of the )?gnu affero general public license
mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla public license | subject to the mozilla public license version 1 1
epl-1.0 | eclipse public license | made available under the terms of the eclipse public license v1 0
epl-2.0 | eclipse public license | made available under the terms of the eclipse public license (?:v )?2 0
cddl | development and distribution | subject to the terms of the common development and distribution license
unlicense | public domain | this is free and unencumbered software released into the public domain
cc0-1.0 | to the extent possible under law | to the extent possible under law .{1,120}? waived all copyright and related or neighboring rights
public-domain | public domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented
boost-1.0 | boost software license | distributed under the boost software license version 1 0
wtfpl | what the fuck | do what the fuck you want to public license
artistic | same terms as perl | same terms as perl itself
artistic | artistic license | licensed under the artistic license
ofl-1.1 | open font license | licensed under the sil open font license version 1 1
cc | creative commons | (?:licensed|released|available) under (?:a|the) creative commons
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
python-2.0 | psf license agreement | psf license agreement
python-2.0 | python software foundation | python software foundation license version 2
postgresql | without a written agreement | permission to use copy modify and distribute this software .{1,90}? without a written agreement is hereby granted
openssl | openssl project | this product includes software developed by the openssl project
proprietary | proprietary and confidential | proprietary and confidential
proprietary | unauthorized copying | unauthorized copying of this .{1,40}? is strictly prohibited
proprietary | all rights reserved | all rights reserved (?:no part of this|do not (?:copy|distribute))
"""

# family: versions | label | keyword | pattern
VERSIONED_NAMES = """
1.0 1.1 2.0 | apache-{v} | apache | apache (?:software )?licen[sc]e (?:version |v )?{v}|apache {v}
1 2 3 | gpl-{v}.0 | general public license | (?:gnu )?general public license (?:version |v )?{v}(?: 0)?
1.0 2.0 3.0 | gpl-{v}-only | gpl | gpl {v} only
1.0 2.0 3.0 | gpl-{v}-or-later | gpl | gpl {v} or later
1 2 3 | gpl-{v}.0 | gpl | (?:gnu )?gpl ?v?{v}(?: 0)?
2.0 2.1 3.0 | lgpl-{v} | general public license | (?:lesser|library) general public license (?:version |v )?{v}
2.0 2.1 3.0 | lgpl-{v}-only | lgpl | lgpl {v} only
2.0 2.1 3.0 | lgpl-{v}-or-later | lgpl | lgpl {v} or later
2.0 2.1 3.0 | lgpl-{v} | lgpl | (?:gnu )?lgpl ?v?{v}
1.0 3.0 | agpl-{v} | agpl | (?:gnu )?agpl ?v?{v}
1 3 | agpl-{v}.0 | affero | affero general public license (?:version |v )?{v}(?: 0)?
1.1 1.2 1.3 | gfdl-{v} | documentation license | free documentation license (?:version |v )?{v}
1.0 1.1 2.0 | mpl-{v} | mozilla | mozilla public license (?:version |v )?{v}
1.0 1.1 2.0 | mpl-{v} | mpl | mpl {v}
1.0 2.0 | epl-{v} | eclipse | eclipse public license (?:version |v )?{v}
1.0 2.0 | epl-{v} | epl | epl {v}
1.0 1.1 | cddl-{v} | cddl | cddl {v}
1.0 1.1 | cddl-{v} | development and distribution | common development and distribution license (?:version |v )?{v}
1.0 1.1 1.2 | eupl-{v} | european union | european union public licen[sc]e (?:version |v )?{v}
1.0 1.1 1.2 | eupl-{v} | eupl | eupl (?:v )?{v}
1.0 2.0 | artistic-{v} | artistic | artistic (?:license )?{v}
1.0 1.1 | ofl-{v} | open font | open font license (?:version |v )?{v}
1.0 1.1 | ofl-{v} | ofl | ofl {v}
1.1 2.0 2.1 3.0 | afl-{v} | academic free | academic free license (?:version |v )?{v}
1.0 2.0 2.1 3.0 | osl-{v} | open software license | open software license (?:version |v )?{v}
1.1 1.2 1.3 | lppl-{v} | latex project | latex project public license (?:version |v )?{v}
1.0 | bsl-{v} | boost software | boost software license (?:version |v )?{v}
1.0 | bsl-{v} | bsl | bsl {v}
1.1 | busl-{v} | business source | business source license (?:version |v )?{v}
1.0 | sspl-{v} | server side | server side public license (?:version |v )?{v}
1.0 | cc0-{v} | cc0 | cc0 (?:universal )?{v}
2 3 4 | bsd-{v}-clause | bsd | bsd {v} clause|{v} clause bsd
1.0 2.0 2.5 3.0 4.0 | cc-by-{v} | creative commons | creative commons attribution {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-{v} | cc by | cc by {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-sa-{v} | creative commons | creative commons attribution share ?alike {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-sa-{v} | cc by sa | cc by sa {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-{v} | creative commons | creative commons attribution non ?commercial {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-{v} | cc by nc | cc by nc {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nd-{v} | creative commons | creative commons attribution no ?deriv(?:ative)?s {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nd-{v} | cc by nd | cc by nd {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-sa-{v} | creative commons | creative commons attribution non ?commercial share ?alike {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-sa-{v} | cc by nc sa | cc by nc sa {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-nd-{v} | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s {v}
1.0 2.0 2.5 3.0 4.0 | cc-by-nc-nd-{v} | cc by nc nd | cc by nc nd {v}
"""

# Names without a version.
NAMES = """
mit | mit licen | mit licen[sc]e
mit | license mit | license mit
mit | licence mit | licence mit
mit | expat | expat licen[sc]e
apache | apache | apache (?:software )?licen[sc]e
gpl | general public license | (?:gnu )?general public license
gpl | gpl | gnu gpl|licen[sc]e gpl|gpl licen[sc]ed?
lgpl | general public license | (?:gnu )?(?:lesser|library) general public license
lgpl | lgpl | lgpl
agpl | affero | (?:gnu )?affero general public license
agpl | agpl | agpl
bsd | bsd | (?:new |simplified |modified |original )?bsd(?: style)? licen[sc]e
isc | isc licen | isc licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
cddl | development and distribution | common development and distribution licen[sc]e
eupl | european union | european union public licen[sc]e
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
artistic | artistic licen | artistic licen[sc]e
ofl | open font | (?:sil )?open font licen[sc]e
gfdl | documentation license | (?:gnu )?free documentation license
boost | boost software | boost software licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
python | python software foundation | python software foundation licen[sc]e
openssl | openssl | openssl licen[sc]e
cc | creative commons | creative commons(?: attribution)?(?: licen[sc]e)?
cc-by-sa | cc by sa | cc by sa
cc-by-nc | cc by nc | cc by nc
busl | business source | business source licen[sc]e
sspl | server side | server side public licen[sc]e
proprietary | proprietary licen | proprietary licen[sc]e
proprietary | commercial licen | commercial licen[sc]e agreement
"""


def _lines(table: str) -> list[list[str]]:
    return [line.split(" | ") for line in table.strip().splitlines()]


def license_rules() -> list[dict]:
    """All rules: label, keyword, pattern (of whole words), priority and certainty."""
    rules = [(label, keyword, pattern, kind) for table, kind in ((NOTICES, NOTICE), (NAMES, NAMED))
             for label, keyword, pattern in _lines(table)]
    for versions, label, keyword, pattern in _lines(VERSIONED_NAMES):
        rules += [(label.replace("{v}", v), keyword, pattern.replace("{v}", v.replace(".", " ")), VERSIONED)
                  for v in versions.split()]
    return [{"label": label, "keyword": keyword, "pattern": f"(?<![^ ])(?:{pattern})(?![^ ])",
             "priority": priority, "certainty": certainty}
            for label, keyword, pattern, (priority, certainty) in rules]
