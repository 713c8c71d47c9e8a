"""Licence wording as templates: what has to stand word for word, what may be left out and what may be replaced.

``<<beginOptional>> ... <<endOptional>>`` encloses words that may be missing, and
``<<var;match=".{0,200}">>`` stands for any words of that many bytes together. Case,
punctuation and line breaks count for nothing.
"""

#: Licence names, each with the templates of its full text or of the notices that refer to it.
TEMPLATES: dict[str, list[str]] = {
    "agpl-3": ["""
        under the <<beginOptional>>terms of the<<endOptional>> GNU Affero General Public License
        <<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>> version 3
    """],
    "apache-2": ["""
        Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License")<<endOptional>>; you may not use this file
        except in compliance with the License.
    """, "under the <<beginOptional>>terms of the<<endOptional>> Apache License <<beginOptional>>version<<endOptional>> 2.0"],
    "bsd-2-clause": ["""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        THIS SOFTWARE IS PROVIDED BY <<var;match=".{1,200}">> "AS IS"
    """],
    "bsd-3-clause": ["""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        <<beginOptional>>3.<<endOptional>> Neither the name of <<var;match=".{1,200}">> may be used to endorse or promote products
        derived from this software without specific prior written permission.
    """],
    "cc-by": ["""
        under a Creative Commons Attribution <<var;match=".{1,3}">> <<beginOptional>>International<<endOptional>> License
    """],
    "cc-by-nc": ["""
        under a Creative Commons Attribution-NonCommercial <<var;match=".{1,3}">> <<beginOptional>>International<<endOptional>> License
    """],
    "cc-by-sa": ["""
        under a Creative Commons Attribution-ShareAlike <<var;match=".{1,3}">> <<beginOptional>>International<<endOptional>> License
    """],
    "gpl-2": ["""
        under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation; <<beginOptional>>either<<endOptional>><<endOptional>> version 2
    """],
    "gpl-3": ["""
        under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>> version 3
    """],
    "isc": ["""
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    """],
    "lgpl-3": ["""
        under the <<beginOptional>>terms of the<<endOptional>> GNU Lesser General Public License
        <<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>> version 3
    """],
    "mit": ["""
        Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;match=".{1,200}">> (the "Software"),
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
    """],
}
