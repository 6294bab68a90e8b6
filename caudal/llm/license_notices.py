"""Public licence notices, as ``(label, mandatory phrase, notice)``.

A notice may be quoted with small changes; its mandatory phrase may not. ``PHRASES`` name a
licence by themselves wherever their words stand in a row.
"""

PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

NOTICES = [
    ("apache-2.0", "apache license version 2 0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "except in compliance with the license",
     'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
     'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software '
     'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
     'either express or implied.'),
    ("mit", "permission is hereby granted free of charge",
     'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
     'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("gpl-3.0", "public license version 3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "version 3 of the license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-2.0", "version 2 of the license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("lgpl", "gnu lesser general public license",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
     "Free Software Foundation"),
    ("agpl", "gnu affero general public license",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
     "Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
    ("isc", "permission to use copy modify",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl-2.0", "mozilla public license v 2 0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "released into the public domain",
     "This is free and unencumbered software released into the public domain."),
    ("cc0", "waived all copyright",
     "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc-by-4.0", "creative commons attribution 4 0",
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "creative commons attribution sharealike 4 0",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
]
