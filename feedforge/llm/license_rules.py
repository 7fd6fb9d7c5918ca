"""Signatures of licenses: what a text says when it is put under one.

Each rule is (label, keywords, pattern, example). ``keywords`` are lower-case parts that every text
matched by the pattern holds; the first of them is one of a few common signs, so most texts are ruled
out by those alone. ``example`` is a text that the rule must match and that has no other label.

Patterns ignore case and match whole words. In them ``~`` stands for spaces and signs between words (also
line breaks and comment marks), ``~?`` for the same or nothing, and ``@`` for what precedes a version number.
"""

from __future__ import annotations

# Identifiers in a machine-readable tag, also in a compound one such as "(MIT OR Apache-2.0)".
TAGS = [
    ("0bsd", "spdx 0bsd", r"0BSD", "SPDX-License-Identifier: 0BSD"),
    ("afl-3", "spdx afl", r"AFL-3\.0", "SPDX-License-Identifier: AFL-3.0"),
    ("agpl-3", "spdx agpl", r"AGPL-3\.0(?:-only|-or-later|\+)?", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("apache-1", "spdx apache", r"Apache-1\.[01]", "SPDX-License-Identifier: Apache-1.1"),
    ("apache-2", "spdx apache", r"Apache-2\.0", "SPDX-License-Identifier: Apache-2.0"),
    ("artistic-1", "spdx artistic", r"Artistic-1\.0(?:-Perl|-cl8)?", "SPDX-License-Identifier: Artistic-1.0-Perl"),
    ("artistic-2", "spdx artistic", r"Artistic-2\.0", "SPDX-License-Identifier: Artistic-2.0"),
    ("bsd-2", "spdx bsd", r"BSD-2-Clause(?:-Patent|-Views)?", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-3", "spdx bsd", r"BSD-3-Clause(?:-Clear|-LBNL)?", "SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd-4", "spdx bsd", r"BSD-4-Clause(?:-UC)?", "SPDX-License-Identifier: BSD-4-Clause"),
    ("bsl-1", "spdx bsl", r"BSL-1\.0", "SPDX-License-Identifier: BSL-1.0"),
    ("busl-1", "spdx busl", r"BUSL-1\.1", "SPDX-License-Identifier: BUSL-1.1"),
    ("cc-by", "spdx cc-by", r"CC-BY-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-4.0"),
    ("cc-by-nc", "spdx cc-by-nc", r"CC-BY-NC-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    ("cc-by-nc-nd", "spdx cc-by-nc-nd", r"CC-BY-NC-ND-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-NC-ND-4.0"),
    ("cc-by-nc-sa", "spdx cc-by-nc-sa", r"CC-BY-NC-SA-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-NC-SA-3.0"),
    ("cc-by-nd", "spdx cc-by-nd", r"CC-BY-ND-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-ND-4.0"),
    ("cc-by-sa", "spdx cc-by-sa", r"CC-BY-SA-[1-4]\.[05]", "SPDX-License-Identifier: CC-BY-SA-2.5"),
    ("cc0", "spdx cc0", r"CC0-1\.0", "SPDX-License-Identifier: CC0-1.0"),
    ("cddl-1", "spdx cddl", r"CDDL-1\.[01]", "SPDX-License-Identifier: CDDL-1.1"),
    ("cecill-2", "spdx cecill", r"CECILL-2\.[01]", "SPDX-License-Identifier: CECILL-2.1"),
    ("epl-1", "spdx epl", r"EPL-1\.0", "SPDX-License-Identifier: EPL-1.0"),
    ("epl-2", "spdx epl", r"EPL-2\.0", "SPDX-License-Identifier: EPL-2.0"),
    ("eupl-1", "spdx eupl", r"EUPL-1\.[012]", "SPDX-License-Identifier: EUPL-1.2"),
    ("gfdl-1", "spdx gfdl", r"GFDL-1\.[123](?:-only|-or-later)?", "SPDX-License-Identifier: GFDL-1.3-only"),
    ("gpl-1", "spdx gpl", r"GPL-1\.0(?:-only|-or-later|\+)?", "SPDX-License-Identifier: GPL-1.0+"),
    ("gpl-2", "spdx gpl", r"GPL-2\.0(?:-only|-or-later|\+)?", "SPDX-License-Identifier: GPL-2.0-only"),
    ("gpl-3", "spdx gpl", r"GPL-3\.0(?:-only|-or-later|\+)?", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("isc", "spdx isc", r"ISC", "SPDX-License-Identifier: ISC"),
    ("lgpl-2", "spdx lgpl", r"LGPL-2\.[01](?:-only|-or-later|\+)?", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("lgpl-3", "spdx lgpl", r"LGPL-3\.0(?:-only|-or-later|\+)?", "SPDX-License-Identifier: LGPL-3.0+"),
    ("mit", "spdx mit", r"MIT", "SPDX-License-Identifier: MIT"),
    ("mit-0", "spdx mit-0", r"MIT-0", "SPDX-License-Identifier: MIT-0"),
    ("mpl-1", "spdx mpl", r"MPL-1\.[01]", "SPDX-License-Identifier: MPL-1.1"),
    ("mpl-2", "spdx mpl", r"MPL-2\.0(?:-no-copyleft-exception)?", "SPDX-License-Identifier: MPL-2.0"),
    ("ms-pl", "spdx ms-pl", r"MS-PL", "SPDX-License-Identifier: MS-PL"),
    ("ms-rl", "spdx ms-rl", r"MS-RL", "SPDX-License-Identifier: MS-RL"),
    ("ncsa", "spdx ncsa", r"NCSA", "SPDX-License-Identifier: NCSA"),
    ("odbl-1", "spdx odbl", r"ODbL-1\.0", "SPDX-License-Identifier: ODbL-1.0"),
    ("ofl-1", "spdx ofl", r"OFL-1\.[01](?:-RFN|-no-RFN)?", "SPDX-License-Identifier: OFL-1.1"),
    ("openssl", "spdx openssl", r"OpenSSL", "SPDX-License-Identifier: OpenSSL"),
    ("php-3", "spdx php", r"PHP-3\.0[01]?", "SPDX-License-Identifier: PHP-3.01"),
    ("postgresql", "spdx postgresql", r"PostgreSQL", "SPDX-License-Identifier: PostgreSQL"),
    ("psf-2", "spdx p", r"(?:PSF-2\.0|Python-2\.0)", "SPDX-License-Identifier: PSF-2.0"),
    ("sspl-1", "spdx sspl", r"SSPL-1\.0", "SPDX-License-Identifier: SSPL-1.0"),
    ("unlicense", "spdx unlicense", r"Unlicense", "SPDX-License-Identifier: Unlicense"),
    ("upl-1", "spdx upl", r"UPL-1\.0", "SPDX-License-Identifier: UPL-1.0"),
    ("wtfpl", "spdx wtfpl", r"WTFPL", "SPDX-License-Identifier: WTFPL"),
    ("zlib", "spdx zlib", r"Zlib", "SPDX-License-Identifier: Zlib"),
]

# Sentences of the licenses themselves and of the notices they ask for.
BODIES = [
    ("0bsd", "hereby granted", "permission~to~use~copy~modify~and~(?:or~)?distribute~this~software~for~any~purpose~with~or~without~fee~is~hereby~granted(?!~provided)", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("agpl-3", "licen affero", "affero~general~public~license~as~published~by~the~free~software~foundation~either~version~3", "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("apache-2", "licen required", "unless~required~by~applicable~law~or~agreed~to~in~writing~software~distributed~under~the~license", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis"),
    ("bsd", "redistribution source", "redistribution~and~use~in~source~and~binary~forms~with~or~without~modification~(?:are|is)~permitted", "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"),
    ("bsd-3", "endorse contributors", "(?:names?~of~its~contributors|contributors)~may~(?:not~)?be~used~to~endorse~or~promote~products", "nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4", "advertising materials", "all~advertising~materials~mentioning~features~or~use~of~this~software~must~display", "All advertising materials mentioning features or use of this software must display the following"),
    ("bsl-1", "hereby organization", "granted~free~of~charge~to~any~person~or~organization~obtaining~a~copy~of~the~software", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("gfdl-1", "licen invariant", "with~no~invariant~sections(?:~with)?~no~front~cover~texts.{0,200}license", "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included"),
    ("gpl-2", "licen general", "general~public~license~as~published~by~the~free~software~foundation~either~version~2", "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("gpl-3", "licen general", "general~public~license~as~published~by~the~free~software~foundation~either~version~3", "the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License"),
    ("isc", "hereby granted", "permission~to~use~copy~modify~and~(?:or~)?distribute~this~software~for~any~purpose~with~or~without~fee~is~hereby~granted~provided", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("lgpl-2", "licen general", "(?:lesser|library)~general~public~license~as~published~by~the~free~software~foundation~either~version~2", "the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("lgpl-3", "licen lesser", "lesser~general~public~license~as~published~by~the~free~software~foundation~either~version~3", "the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("mit", "hereby charge", "permission~is~hereby~granted~free~of~charge~to~any~person~obtaining~a~copy(?!~of~the~font)(?!.{0,120}~to~deal~with~the)", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ncsa", "hereby charge", "permission~is~hereby~granted~free~of~charge~to~any~person~obtaining~a~copy.{0,120}~to~deal~with~the~software", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal with the Software'),
    ("ofl-1", "hereby font", "any~person~obtaining~a~copy~of~the~font~software", "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software"),
    ("openssl", "openssl project", "this~product~includes~software~developed~by~the~openssl~project", "This product includes software developed by the OpenSSL Project"),
    ("php-3", "php includes", "this~product~includes~php~software", "This product includes PHP software, freely available"),
    ("postgresql", "hereby agreement", "distribute~this~software~and~its~documentation~for~any~purpose~without~fee~and~without~a~written~agreement~is~hereby~granted", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("public-domain", "domain into", "(?:released|placed|put|dedicated)~(?:in)?to~the~public~domain~by~(?:the|its)~authors?", "This code was released into the public domain by its author"),
    ("unlicense", "domain unencumbered", "free~and~unencumbered~software~released~into~the~public~domain", "This is free and unencumbered software released into the public domain."),
    ("upl-1", "hereby condition", "subject~to~the~condition~set~forth~below~permission~is~hereby~granted~to~any~person~obtaining~a~copy", "Subject to the condition set forth below, permission is hereby granted to any person obtaining a copy of this software"),
    ("zlib", "altered source", "altered~source~versions~must~be~plainly~marked~as~such", "Altered source versions must be plainly marked as such"),
]

# Full names, with the version where versions differ in their terms.
NAMES = [
    ("0bsd", "licen bsd", "(?:0|zero)~clause~bsd~licen[cs]e", "Zero-Clause BSD License"),
    ("0bsd", "licen bsd", "bsd~(?:0|zero)~clause~licen[cs]e", "BSD Zero Clause License"),
    ("afl-3", "licen academic", r"academic~free~licen[cs]e@3(?:\.0)?", "Academic Free License v. 3.0"),
    ("agpl-3", "licen affero", r"(?:gnu~)?affero~general~public~licen[cs]e@3(?:\.0)?", "GNU Affero General Public License v3.0"),
    ("apache-1", "licen apache", r"apache~(?:software~)?licen[cs]e@1(?:\.[01])?", "Apache Software License, Version 1.1"),
    ("apache-2", "licen apache", r"apache~(?:software~)?licen[cs]e@2(?:\.0)?", "the Apache License, Version 2.0"),
    ("apache-2", "licen apache", r"apache@2(?:\.0)?~licen[cs]ed?", "Apache 2.0 licensed"),
    ("artistic-1", "licen artistic", r"artistic~licen[cs]e@1(?:\.0)?", "the Artistic License 1.0"),
    ("artistic-2", "licen artistic", r"artistic~licen[cs]e@2(?:\.0)?", "the Artistic License 2.0"),
    ("bsd-2", "licen bsd", "(?:2~clause|two~clause|simplified|freebsd)~bsd~licen[cs]ed?", "Simplified BSD License"),
    ("bsd-2", "licen freebsd", "freebsd~licen[cs]e", "the FreeBSD license"),
    ("bsd-2", "licen bsd", "bsd~(?:2|two)~clause~(?:simplified~)?licen[cs]e", 'BSD 2-Clause "Simplified" License'),
    ("bsd-3", "licen bsd", "(?:3~clause|three~clause|new|modified|revised)~bsd~licen[cs]ed?", "the 3-clause BSD license"),
    ("bsd-3", "licen bsd", "bsd~(?:3|three)~clause~(?:(?:new~or~)?revised~)?licen[cs]e", 'BSD 3-Clause "New" or "Revised" License'),
    ("bsd-4", "licen bsd", "(?:4~clause|four~clause|original|old)~bsd~licen[cs]e", "the original BSD license"),
    ("bsd-4", "licen bsd", "bsd~(?:4|four)~clause~(?:original~or~old~)?licen[cs]e", "BSD 4-Clause License"),
    ("bsl-1", "licen boost", "boost~software~licen[cs]e", "Boost Software License - Version 1.0"),
    ("busl-1", "licen business", "business~source~licen[cs]e", "Business Source License 1.1"),
    ("cc-by", "creative attribution", r"creative~commons~attribution(?!~(?:non~?commercial|no~?deriv|share))", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "creative commercial", r"creative~commons~attribution~non~?commercial(?!~(?:no~?deriv|share))", "Creative Commons Attribution-NonCommercial 4.0"),
    ("cc-by-nc-nd", "creative deriv", r"creative~commons~attribution~non~?commercial~no~?deriv(?:ative)?s?(?:~works)?", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    ("cc-by-nc-sa", "creative share", r"creative~commons~attribution~non~?commercial~share~?alike", "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported"),
    ("cc-by-nd", "creative deriv", r"creative~commons~attribution~no~?deriv(?:ative)?s?(?:~works)?", "Creative Commons Attribution-NoDerivs 3.0"),
    ("cc-by-sa", "creative share", r"creative~commons~attribution~share~?alike", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("cc0", "creative zero", "creative~commons~zero", "Creative Commons Zero v1.0 Universal"),
    ("cc0", "domain dedication", r"cc0~1\.0~universal~public~domain~dedication", "CC0 1.0 Universal Public Domain Dedication"),
    ("cddl-1", "licen distribution", "common~development~and~distribution~licen[cs]e", "Common Development and Distribution License"),
    ("cecill-2", "licen cecill", r"cecill~(?:free~software~)?licen[cs]e(?:(?:~agreement)?@2(?:\.[01])?)?", "CeCILL Free Software License Agreement v2.1"),
    ("cecill-2", "licen cecill", r"licence~cecill", "sous licence CeCILL"),
    ("cpl-1", "licen common", "common~public~licen[cs]e", "Common Public License 1.0"),
    ("epl-1", "licen eclipse", r"eclipse~public~licen[cs]e@1(?:\.0)?", "Eclipse Public License v1.0"),
    ("epl-2", "licen eclipse", r"eclipse~public~licen[cs]e@2(?:\.0)?", "Eclipse Public License - v 2.0"),
    ("eupl-1", "licen european", "european~union~public~licen[cs]e", "European Union Public Licence v. 1.2"),
    ("gfdl-1", "licen documentation", "(?:gnu~)?free~documentation~licen[cs]e", "GNU Free Documentation License, Version 1.3"),
    ("gpl-1", "licen general", r"(?:gnu~)?general~public~licen[cs]e@1(?:\.0)?", "GNU General Public License version 1"),
    ("gpl-2", "licen general", r"(?:gnu~)?general~public~licen[cs]e@2(?:\.0)?", "GNU General Public License, version 2"),
    ("gpl-3", "licen general", r"(?:gnu~)?general~public~licen[cs]e@3(?:\.0)?", "GNU General Public License v3.0"),
    ("hpnd", "licen historical", "historical~permission~notice~and~disclaimer(?:~licen[cs]e)?", "Historical Permission Notice and Disclaimer license"),
    ("isc", "licen isc", "isc~licen[cs]ed?", "ISC License"),
    ("lgpl-2", "licen general", r"(?:gnu~)?(?:lesser|library)~general~public~licen[cs]e@2(?:\.[01])?", "GNU Library General Public License, version 2"),
    ("lgpl-3", "licen lesser", r"(?:gnu~)?lesser~general~public~licen[cs]e@3(?:\.0)?", "GNU Lesser General Public License v3"),
    ("mit", "licen mit", "mit~licen[cs]ed?", "MIT License"),
    ("mit", "licen expat", "expat~licen[cs]e", "the Expat licence"),
    ("mit-0", "licen mit", "mit~no~attribution~licen[cs]e", "MIT No Attribution License"),
    ("mpl-1", "licen mozilla", r"mozilla~public~licen[cs]e@1(?:\.[01])?", "Mozilla Public License Version 1.1"),
    ("mpl-2", "licen mozilla", r"mozilla~public~licen[cs]e@2(?:\.0)?", "Mozilla Public License, v. 2.0"),
    ("ms-pl", "licen microsoft", "microsoft~public~licen[cs]e", "Microsoft Public License"),
    ("ms-rl", "licen microsoft", "microsoft~reciprocal~licen[cs]e", "Microsoft Reciprocal License"),
    ("ncsa", "licen illinois", "university~of~illinois.{0,20}open~source~licen[cs]e", "University of Illinois/NCSA Open Source License"),
    ("odbl-1", "licen database", "open~(?:data~commons~open~)?database~licen[cs]e", "Open Data Commons Open Database License"),
    ("odc-by-1", "licen commons", "open~data~commons~attribution~licen[cs]e", "Open Data Commons Attribution License v1.0"),
    ("ofl-1", "licen font", "(?:sil~)?open~font~licen[cs]e", "SIL Open Font License 1.1"),
    ("openssl", "licen openssl", "openssl~licen[cs]e", "OpenSSL License"),
    ("osl-3", "licen open", r"open~software~licen[cs]e@3(?:\.0)?", "Open Software License 3.0"),
    ("pddl-1", "licen domain", "public~domain~dedication~(?:and|&)~licen[cs]e", "Public Domain Dedication and License"),
    ("php-3", "licen php", "php~licen[cs]e", "the PHP License, version 3.01"),
    ("postgresql", "licen postgresql", "postgresql~licen[cs]e", "the PostgreSQL License"),
    ("psf-2", "licen python", "python~software~foundation~licen[cs]e", "Python Software Foundation License Version 2"),
    ("qpl-1", "licen public", "q~public~licen[cs]e", "Q Public License"),
    ("sspl-1", "licen server", "server~side~public~licen[cs]e", "Server Side Public License"),
    ("unlicense", "licen unlicense", "(?:the~)?unlicense", "released under the Unlicense"),
    ("upl-1", "licen universal", "universal~permissive~licen[cs]e", "Universal Permissive License v 1.0"),
    ("vim", "licen vim", "vim~licen[cs]e", "the Vim license"),
    ("wtfpl", "licen want", r"do~what~the~f\S{1,4}~you~want~to~public~licen[cs]e", "Do What The F*ck You Want To Public License"),
    ("x11", "licen x11", "x11~licen[cs]e", "the X11 license"),
    ("zlib", "licen zlib", "zlib~(?:libpng~)?licen[cs]e", "the zlib/libpng License"),
    ("zpl-2", "licen zope", r"zope~public~licen[cs]e", "Zope Public License 2.1"),
]

# Addresses of license texts.
ADDRESSES = [
    ("afl-3", "licen afl", r"opensource\.org/licenses?/afl-3", "https://opensource.org/licenses/AFL-3.0"),
    ("agpl-3", "licen agpl", r"gnu\.org/licenses/agpl", "https://www.gnu.org/licenses/agpl-3.0.html"),
    ("agpl-3", "licen agpl", r"opensource\.org/licenses?/agpl", "https://opensource.org/licenses/AGPL-3.0"),
    ("apache-1", "licen apache", r"apache\.org/licenses/license-1", "http://www.apache.org/licenses/LICENSE-1.1"),
    ("apache-2", "licen apache", r"apache\.org/licenses/license-2", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2", "licen apache", r"opensource\.org/licenses?/apache-2", "https://opensource.org/licenses/Apache-2.0"),
    ("artistic-2", "artistic_license", r"perlfoundation\.org/artistic_license_2", "http://www.perlfoundation.org/artistic_license_2_0"),
    ("bsd-2", "licen bsd", r"opensource\.org/licenses?/bsd-2", "https://opensource.org/licenses/BSD-2-Clause"),
    ("bsd-3", "licen bsd", r"opensource\.org/licenses?/bsd-3", "https://opensource.org/license/bsd-3-clause"),
    ("bsl-1", "licen boost", r"boost\.org/license_1", "http://www.boost.org/LICENSE_1_0.txt"),
    ("cc-by", "creative licen", r"creativecommons\.org/licenses/by/", "https://creativecommons.org/licenses/by/4.0/"),
    ("cc-by-nc", "creative licen", r"creativecommons\.org/licenses/by-nc/", "https://creativecommons.org/licenses/by-nc/4.0/"),
    ("cc-by-nc-nd", "creative licen", r"creativecommons\.org/licenses/by-nc-nd/", "https://creativecommons.org/licenses/by-nc-nd/4.0/"),
    ("cc-by-nc-sa", "creative licen", r"creativecommons\.org/licenses/by-nc-sa/", "https://creativecommons.org/licenses/by-nc-sa/3.0/"),
    ("cc-by-nd", "creative licen", r"creativecommons\.org/licenses/by-nd/", "https://creativecommons.org/licenses/by-nd/4.0/"),
    ("cc-by-sa", "creative licen", r"creativecommons\.org/licenses/by-sa/", "https://creativecommons.org/licenses/by-sa/4.0/"),
    ("cc0", "creative zero", r"creativecommons\.org/publicdomain/zero", "https://creativecommons.org/publicdomain/zero/1.0/"),
    ("cddl-1", "licen cddl", r"opensource\.org/licenses?/cddl", "https://opensource.org/licenses/CDDL-1.0"),
    ("cecill-2", "licen cecill", r"cecill\.info/licen[cs]es?/", "http://www.cecill.info/licences/Licence_CeCILL_V2.1-en.html"),
    ("epl-1", "eclipse legal", r"eclipse\.org/legal/epl-v10", "http://www.eclipse.org/legal/epl-v10.html"),
    ("epl-2", "eclipse legal", r"eclipse\.org/legal/epl-(?:2|v20)", "https://www.eclipse.org/legal/epl-2.0/"),
    ("eupl-1", "eupl joinup", r"joinup\.ec\.europa\.eu/\S{0,80}eupl", "https://joinup.ec.europa.eu/software/page/eupl"),
    ("gfdl-1", "licen fdl", r"gnu\.org/licenses/fdl", "https://www.gnu.org/licenses/fdl-1.3.html"),
    ("gpl-2", "licen gpl", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2", "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html"),
    ("gpl-2", "licen gpl", r"opensource\.org/licenses?/gpl-2", "https://opensource.org/licenses/GPL-2.0"),
    ("gpl-3", "licen gpl", r"gnu\.org/licenses/gpl-3", "https://www.gnu.org/licenses/gpl-3.0.txt"),
    ("gpl-3", "licen gpl", r"opensource\.org/licenses?/gpl-3", "https://opensource.org/licenses/GPL-3.0"),
    ("isc", "licen isc", r"opensource\.org/licenses?/isc", "https://opensource.org/licenses/ISC"),
    ("lgpl-2", "licen lgpl", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2", "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html"),
    ("lgpl-3", "licen lgpl", r"gnu\.org/licenses/lgpl-3", "https://www.gnu.org/licenses/lgpl-3.0.html"),
    ("mit", "licen mit", r"opensource\.org/licenses?/mit(?:-license)?(?![a-z0-9-])", "http://www.opensource.org/licenses/mit-license.php"),
    ("mpl-1", "mozilla mpl", r"mozilla\.org/mpl/(?:mpl-)?1", "http://www.mozilla.org/MPL/1.1/"),
    ("mpl-2", "mozilla mpl", r"mozilla\.org/(?:en-us/)?mpl/2", "http://mozilla.org/MPL/2.0/."),
    ("ms-pl", "licen ms-pl", r"opensource\.org/licenses?/ms-pl", "https://opensource.org/licenses/MS-PL"),
    ("ncsa", "licen ncsa", r"opensource\.org/licenses?/ncsa", "https://opensource.org/licenses/NCSA"),
    ("odbl-1", "licen odbl", r"opendatacommons\.org/licenses/odbl", "https://opendatacommons.org/licenses/odbl/1-0/"),
    ("ofl-1", "sil.org ofl", r"scripts\.sil\.org/ofl", "https://scripts.sil.org/OFL"),
    ("php-3", "licen php", r"php\.net/license", "http://www.php.net/license/3_01.txt"),
    ("unlicense", "licen unlicense", r"unlicense\.org", "For more information, please refer to <http://unlicense.org/>"),
    ("upl-1", "licen upl", r"opensource\.org/licenses?/upl", "https://opensource.org/licenses/UPL"),
    ("wtfpl", "wtfpl", r"wtfpl\.net", "http://www.wtfpl.net/"),
    ("zlib", "licen zlib", r"opensource\.org/licenses?/zlib", "https://opensource.org/licenses/Zlib"),
]

# Abbreviations and short statements.
SHORT = [
    ("agpl-3", "gpl agpl", r"(?:gnu~)?agpl~?(?:v|version)?~?3(?:\.0)?\+?", "AGPLv3"),
    ("apache-2", "licen apache", r"licen[cs]e~apache@2(?:\.0)?", '"license": "Apache-2.0"'),
    ("apache-2", "asl2", r"asl2(?:\.0)?", "License tag ASL2.0"),
    ("bsd-2", "licen bsd", r"licen[cs]e~bsd~2~clause", '"license": "BSD-2-Clause"'),
    ("bsd-3", "licen bsd", r"licen[cs]e~bsd~3~clause", '"license": "BSD-3-Clause"'),
    ("cc-by", "cc by", r"cc~by(?!~(?:nc|nd|sa)(?![\p{L}\p{N}]))", "CC BY 4.0"),
    ("cc-by-nc", "cc by nc", r"cc~by~nc(?!~(?:nd|sa)(?![\p{L}\p{N}]))", "CC BY-NC 4.0"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc~by~(?:nc~nd|nd~nc)", "CC BY-NC-ND 4.0"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc~by~(?:nc~sa|sa~nc)", "CC-BY-NC-SA"),
    ("cc-by-nd", "cc by nd", r"cc~by~nd(?!~nc(?![\p{L}\p{N}]))", "CC BY-ND 3.0"),
    ("cc-by-sa", "cc by sa", r"cc~by~sa(?!~nc(?![\p{L}\p{N}]))", "CC BY-SA 4.0"),
    ("cc0", "cc0", r"cc0", "Data: CC0"),
    ("eupl-1", "eupl", r"eupl@?1(?:\.[012])?", "EUPL v1.2"),
    ("gpl-2", "gpl", r"(?:gnu~)?gpl~?(?:v|version)?~?2(?:\.0)?\+?", "GPLv2+"),
    ("gpl-3", "gpl", r"(?:gnu~)?gpl~?(?:v|version)?~?3(?:\.0)?\+?", "Licensed under GPLv3"),
    ("isc", "licen isc", r"licen[cs]e~isc", '"license": "ISC"'),
    ("lgpl-2", "gpl lgpl", r"(?:gnu~)?lgpl~?(?:v|version)?~?2(?:\.[01])?\+?", "LGPL 2.1"),
    ("lgpl-3", "gpl lgpl", r"(?:gnu~)?lgpl~?(?:v|version)?~?3(?:\.0)?\+?", "GNU LGPLv3"),
    ("mit", "licen mit", r"licen[cs]e~mit(?!~0)", "License: MIT"),
    ("mpl-2", "licen mpl", r"licen[cs]ed?~(?:under~)?(?:the~)?mpl@?2(?:\.0)?", "licensed under MPL 2.0"),
    ("unlicense", "licen unlicense", r"licen[cs]e~unlicense", "License: Unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", "WTFPL"),
]

# Families named without the version that would tell their terms apart.
FAMILIES = [
    ("agpl", "licen affero", "(?:gnu~)?affero~general~public~licen[cs]e", "the GNU Affero General Public License"),
    ("agpl", "gpl agpl", "agpl", "under the AGPL"),
    ("apache", "licen apache", "apache~(?:software~)?licen[cs]ed?", "the Apache license"),
    ("artistic", "licen artistic", "artistic~licen[cs]e", "the Artistic License"),
    ("bsd", "licen bsd", "bsd~(?:style~)?licen[cs]ed?", "BSD license"),
    ("cc", "creative licen", "creative~commons~licen[cs]ed?", "a Creative Commons license"),
    ("epl", "licen eclipse", "eclipse~public~licen[cs]e", "the Eclipse Public License"),
    ("gpl", "licen general", "(?:gnu~)?general~public~licen[cs]e", "the GNU General Public License"),
    ("gpl", "gpl", "(?:gnu~)?gpl", "under the GPL"),
    ("lgpl", "licen general", "(?:gnu~)?(?:lesser|library)~general~public~licen[cs]e", "the GNU Lesser General Public License"),
    ("lgpl", "gpl lgpl", "(?:gnu~)?lgpl", "under the LGPL"),
    ("mpl", "licen mozilla", "mozilla~public~licen[cs]e", "the Mozilla Public License"),
]

# How sure the rules of each group are, the best first: where detections overlap, an earlier group wins.
GROUPS = [(TAGS, 1.0), (BODIES, 0.95), (NAMES, 0.9), (ADDRESSES, 0.8), (SHORT, 0.7), (FAMILIES, 0.5)]
