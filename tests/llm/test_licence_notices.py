"""The usual notice of each common licence gives exactly that licence's label."""

from __future__ import annotations

from oddsflow.llm import licences

GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
       "Free Software Foundation; {2} of the License, or (at your option) any later version. This {0} is distributed in the hope "
       "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
       "PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}.")
MIT = ("Copyright (c) 2020 Someone. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
       "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
       "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
       "persons to whom the Software is furnished to do so")
KEPT = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies."
AS_IS = " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."
BSD = ("Copyright (c) 2020, Someone. All rights reserved. Redistribution and use in source and binary forms, with or without "
       "modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the "
       "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce "
       "the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
       "provided with the distribution. ")
BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
NEITHER = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
           "derived from this software without specific prior written permission. ")
ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
CC = "This work is licensed under a Creative Commons {} International License."

NOTICES = [
    ("gpl-2.0", GNU.format("program", "General Public License", "either version 2")),
    ("gpl-2.0", GNU.format("program", "General Public License", "version 2")),
    ("gpl-3.0", GNU.format("program", "General Public License", "either version 3")),
    ("lgpl-2.0", GNU.format("library", "Library General Public License", "either version 2")),
    ("lgpl-2.1", GNU.format("library", "Lesser General Public License", "either version 2.1")),
    ("lgpl-3.0", GNU.format("library", "Lesser General Public License", "either version 3")),
    ("agpl-3.0", GNU.format("program", "Affero General Public License", "either version 3")),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
             "License, Version 1.3 or any later version published by the Free Software Foundation"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-1.1", BSD + "3. The end-user documentation must include: \"This product includes software developed by the Apache "
                         "Software Foundation (http://www.apache.org/).\""),
    ("mit", MIT + KEPT + AS_IS),
    ("mit-0", MIT + "." + AS_IS),
    ("json", MIT + KEPT + " The Software shall be used for Good, not Evil." + AS_IS),
    ("x11", MIT + KEPT + AS_IS + " Except as contained in this notice, the name of the X Consortium shall not be used in advertising"),
    ("bsd-2-clause", BSD + BSD_END),
    ("bsd-3-clause", BSD + "3. " + NEITHER + BSD_END),
    ("bsd-4-clause", BSD + "3. " + ADVERTISING + "This product includes software developed by someone. 4. " + NEITHER + BSD_END),
    ("openssl", BSD + "3. " + ADVERTISING + "\"This product includes software developed by the OpenSSL Project\""),
    ("isc", ISC + ", provided that the above copyright notice and this permission notice appear in all copies." + AS_IS),
    ("0bsd", ISC + "." + AS_IS),
    ("ncsa", MIT.replace("to deal in", "to deal with") + ", subject to the following conditions: " + NEITHER + AS_IS),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("epl-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License v1.0 which accompanies this distribution"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("edl-1.0", "made available under the terms of the Eclipse Distribution License v. 1.0"),
    ("cddl-1.0", "subject to the terms of the Common Development and Distribution License (the \"License\")."),
    ("cpl-1.0", "are made available under the terms of the Common Public License v1.0"),
    ("ipl-1.0", "IBM Public License Version 1.0"),
    ("eupl-1.1", "Licensed under the EUPL, Version 1.1 or - as soon they will be approved - subsequent versions of the EUPL"),
    ("eupl-1.2", "Licensed under the EUPL, Version 1.2 or - as soon they will be approved - subsequent versions of the EUPL"),
    ("cecill-2.1", "This software is governed by the CeCILL license under French law"),
    ("cecill-b", "This software is governed by the CeCILL-B license under French law"),
    ("artistic-2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation."),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("busl-1.1", "Business Source License 1.1"),
    ("sspl-1.0", "under the terms of the Server Side Public License, version 1, as published by MongoDB, Inc."),
    ("elastic-2.0", "Licensed under the Elastic License 2.0; you may not use this file except in compliance with the Elastic License 2.0."),
    ("zlib", "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("php-3.01", "This source file is subject to version 3.01 of the PHP license, that is bundled with this package"),
    ("python-2.0", "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2"),
    ("ruby", "Ruby is copyrighted free software by Yukihiro Matsumoto."),
    ("postgresql", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
                   "and without a written agreement is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("afl-3.0", "Licensed under the Academic Free License version 3.0"),
    ("osl-3.0", "Licensed under the Open Software License version 3.0"),
    ("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("odbl-1.0", "This database is made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/."),
    ("ms-pl", "This source code is subject to the terms of the Microsoft Public License"),
    ("upl-1.0", "Licensed under the Universal Permissive License v 1.0 as shown at https://oss.oracle.com/licenses/upl."),
    ("cc0-1.0", "You should have received a copy of the CC0 Public Domain Dedication along with this software."),
    ("cc-by-4.0", CC.format("Attribution 4.0")),
    ("cc-by-sa", CC.format("Attribution-ShareAlike 4.0")),
    ("cc-by-nc", CC.format("Attribution-NonCommercial 4.0")),
    ("cc-by-nc-sa", CC.format("Attribution-NonCommercial-ShareAlike 4.0")),
    ("cc-by-nc-nd", CC.format("Attribution-NonCommercial-NoDerivatives 4.0")),
    ("zpl-2.1", "This software is subject to the provisions of the Zope Public License, Version 2.1 (ZPL)."),
    ("mulanpsl-2.0", "This software is licensed under Mulan PSL v2."),
    ("proprietary", "Copyright 2020 Someone. All rights reserved."),
]


def test_notices_of_common_licences(spark):
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in licences.scan_licences(docs).collect()}
    wrong = {NOTICES[i][1][:60]: (NOTICES[i][0], labels) for i, labels in found.items() if labels != {NOTICES[i][0]}}
    assert not wrong and len(found) == len(NOTICES)
