"""Standard notices of common licenses, as they stand in files.

Each has a label, the notice, and the phrases that it can't do without.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

APACHE_2 = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
the following restrictions: The origin of this software must not be misrepresented; you must not claim that you
wrote the original software."""

NOTICES = [
    ("mit", MIT, ["permission is hereby granted", "without restriction"]),
    ("apache-2", APACHE_2, ["apache license", "version 2"]),
    ("gpl-2", GNU.format(name="General Public License", version="2"), ["gnu general public", "version 2"]),
    ("gpl-3", GNU.format(name="General Public License", version="3"), ["gnu general public", "version 3"]),
    ("lgpl", GNU.format(name="Lesser General Public License", version="2.1"), ["gnu lesser general public"]),
    ("agpl", GNU.format(name="Affero General Public License", version="3"), ["gnu affero general public"]),
    ("bsd", BSD, ["source and binary forms", "retain the above copyright"]),
    ("isc", ISC, ["with or without fee", "permission notice appear"]),
    ("mpl", MPL_2, ["mozilla public license"]),
    ("zlib", ZLIB, ["must not be misrepresented"]),
]
