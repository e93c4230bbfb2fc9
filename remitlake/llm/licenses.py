"""License detection with ordered signature rules.

Texts that hold none of the keywords are passed over. The others are reduced to lower-case words with
one space between, and every rule whose keyword occurs is applied. A rule names a license in one of
three forms, from the most to the least telling: a machine-readable identifier, a grant, and the bare
name. A detection inside a longer one of the same or a more telling form is suppressed, so "general
public license" inside "gnu lesser general public license version 3" isn't reported. Notices that don't
name their license are known by their characteristic sentences, which weigh as much as a grant, as does the
address of a license's text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases reported wherever their words stand in a row, whatever else is found there.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Keyword (it must occur in the reduced text, except for identifiers), label, name in running text, short identifier; `{v}` stands for each version listed. Text
# is matched as words, so "2.0" is "2 0".
LICENSES = [
    ("mit licen", "mit", "mit licen[cs]e", "mit", [""]),
    ("apache", "apache-{v}", "apache (?:software )?licen[cs]e(?: version)? v?{v}(?: 0)?", "apache {v}(?: 0)?", ["1", "1 1", "2"]),
    ("affero", "agpl-{v}", "(?:gnu )?affero general public licen[cs]e(?: version)? v?{v}(?: 0)?", "agpl {v}(?: 0)?(?: only| or later)?", ["1", "3"]),
    ("agpl", "agpl-{v}", "agpl ?v?{v}(?: 0)?", "agpl {v}(?: 0)?(?: only| or later)?", ["1", "3"]),
    ("general public", "lgpl-{v}", "(?:gnu )?(?:lesser|library) general public licen[cs]e(?: version)? v?{v}(?: 0)?", "lgpl {v}(?: 0)?(?: only| or later)?", ["2", "2 1", "3"]),
    ("lgpl", "lgpl-{v}", "lgpl ?v?{v}(?: 0)?", "lgpl {v}(?: 0)?(?: only| or later)?", ["2", "2 1", "3"]),
    ("general public", "gpl-{v}", "(?:gnu )?general public licen[cs]e(?: version)? v?{v}(?: 0)?", "gpl {v}(?: 0)?(?: only| or later)?", ["1", "2", "3"]),
    ("gpl", "gpl-{v}", "gpl ?v?{v}(?: 0)?", "gpl {v}(?: 0)?(?: only| or later)?", ["1", "2", "3"]),
    ("general public", "gpl", "(?:gnu )?general public licen[cs]e", "gpl", [""]),
    ("general public", "lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e", "lgpl", [""]),
    ("free documentation", "gfdl-{v}", "(?:gnu )?free documentation licen[cs]e(?: version)? v?{v}", "gfdl {v}(?: only| or later)?", ["1 1", "1 2", "1 3"]),
    ("mozilla", "mpl-{v}", "mozilla public licen[cs]e(?: version)? v?{v}", "mpl {v}", ["1 0", "1 1", "2 0"]),
    ("eclipse", "epl-{v}", "eclipse public licen[cs]e(?: version)? v?{v}", "epl {v}", ["1 0", "2 0"]),
    ("common development", "cddl-{v}", "common development and distribution licen[cs]e(?: version)? v?{v}", "cddl {v}", ["1 0", "1 1"]),
    ("european union", "eupl-{v}", "european union public licen[cs]e(?: version)? v?{v}", "eupl {v}", ["1 1", "1 2"]),
    ("bsd", "bsd-{v}-clause", "(?:bsd {v} clause|{v} clause bsd)(?: licen[cs]e)?", "bsd {v} clause", ["0", "1", "2", "3", "4"]),
    ("bsd", "bsd", "bsd licen[cs]e", "bsd", [""]),
    ("isc licen", "isc", "isc licen[cs]e", "isc", [""]),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", "zlib", [""]),
    ("boost software", "boost-1", "boost software licen[cs]e(?: version)?(?: 1 0)?", "bsl 1 0", [""]),
    ("unlicense", "unlicense", "the unlicense", "unlicense", [""]),
    ("artistic licen", "artistic-{v}", "artistic licen[cs]e(?: version)? {v}", "artistic {v}", ["1 0", "2 0"]),
    ("open font", "ofl-1", "(?:sil )?open font licen[cs]e(?: version)?(?: 1 [01])?", "ofl 1 [01]", [""]),
    ("python software", "psf-2", "python software foundation licen[cs]e(?: version 2)?", "psf 2 0", [""]),
    ("academic free", "afl-{v}", "academic free licen[cs]e(?: version)? v?{v}", "afl {v}", ["2 1", "3 0"]),
    ("open software", "osl-{v}", "open software licen[cs]e(?: version)? v?{v}", "osl {v}", ["2 1", "3 0"]),
    ("microsoft", "ms-{v}", "microsoft {v} licen[cs]e", "ms {v}", ["public", "reciprocal"]),
    ("open database", "odbl-1", "open database licen[cs]e(?: v?1 0)?", "odbl 1 0", [""]),
    ("cc0", "cc0-1", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0", [""]),
    ("cc by", "cc-{v}", "cc {v}(?: [1-4] [05])?", "cc {v} [1-4] [05]", ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]),
    ("creative commons", "cc-by", "creative commons attribution(?: [1-4] [05])?", "cc by", [""]),
    ("creative commons", "cc-by-sa", "creative commons attribution share ?alike(?: [1-4] [05])?", "cc by sa", [""]),
    ("creative commons", "cc-by-nc", "creative commons attribution non ?commercial(?: [1-4] [05])?", "cc by nc", [""]),
    ("creative commons", "cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?", "cc by nd", [""]),
    ("creative commons", "cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?", "cc by nc sa", [""]),
    ("creative commons", "cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?", "cc by nc nd", [""]),
    ("bsd licen", "bsd-2-clause", "(?:simplified|free) bsd licen[cs]e", "bsd 2 clause freebsd", [""]),
    ("bsd licen", "bsd-3-clause", "(?:new|modified|revised) bsd licen[cs]e", "bsd 3 clause", [""]),
    ("bsd licen", "bsd-4-clause", "(?:original|old) bsd licen[cs]e", "bsd 4 clause uc", [""]),
    ("x11 licen", "x11", "x11 licen[cs]e", "x11", [""]),
    ("expat licen", "mit", "expat licen[cs]e", "mit", [""]),
    ("w3c software", "w3c", "w3c software (?:notice and |and document )?licen[cs]e", "w3c", [""]),
    ("openssl licen", "openssl", "openssl licen[cs]e", "openssl", [""]),
    ("php licen", "php-3", "php licen[cs]e(?: version)?(?: 3 01?)?", "php 3 01?", [""]),
    ("zope public", "zpl-{v}", "zope public licen[cs]e(?: zpl)?(?: version)? v?{v}", "zpl {v}", ["2 0", "2 1"]),
    ("sleepycat", "sleepycat", "sleepycat(?: software)?(?: public)? licen[cs]e", "sleepycat", [""]),
    ("postgresql licen", "postgresql", "postgresql licen[cs]e", "postgresql", [""]),
    ("ruby licen", "ruby", "ruby licen[cs]e", "ruby", [""]),
    ("vim licen", "vim", "vim licen[cs]e", "vim", [""]),
    ("curl licen", "curl", "curl licen[cs]e", "curl", [""]),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e", "ncsa", [""]),
    ("blue oak", "blueoak-1", "blue oak model licen[cs]e(?: 1 0 0)?", "blueoak 1 0 0", [""]),
    ("mulan", "mulan-psl-{v}", "mulan (?:psl|permissive software licen[cs]e)(?: version)? v?{v}", "mulanpsl {v} 0", ["1", "2"]),
    ("business source", "busl-1-1", "business source licen[cs]e(?: version)?(?: 1 1)?", "busl 1 1", [""]),
    ("server side public", "sspl-1", "server side public licen[cs]e(?: version)?(?: v?1)?", "sspl 1 0", [""]),
    ("elastic licen", "elastic-2", "elastic licen[cs]e(?: version)?(?: v?2 0)?", "elastic 2 0", [""]),
    ("common public licen", "cpl-1", "common public licen[cs]e(?: version)?(?: v?1 0)?", "cpl 1 0", [""]),
    ("common public attribution", "cpal-1", "common public attribution licen[cs]e(?: version)?(?: 1 0)?", "cpal 1 0", [""]),
    ("ibm public", "ipl-1", "ibm public licen[cs]e(?: version)?(?: 1 0)?", "ipl 1 0", [""]),
    ("sun public", "spl-1", "sun public licen[cs]e(?: version)?(?: 1 0)?", "spl 1 0", [""]),
    ("netscape public", "npl-{v}", "netscape public licen[cs]e(?: version)? v?{v}", "npl {v}", ["1 0", "1 1"]),
    ("apple public", "apsl-{v}", "apple public source licen[cs]e(?: version)? v?{v}", "apsl {v}", ["1 2", "2 0"]),
    ("q public", "qpl-1", "q public licen[cs]e(?: version)?(?: 1 0)?", "qpl 1 0", [""]),
    ("reciprocal public", "rpl-1-5", "reciprocal public licen[cs]e(?: version)?(?: 1 5)?", "rpl 1 5", [""]),
    ("educational community", "ecl-2", "educational community licen[cs]e(?: version)?(?: 2 0)?", "ecl 2 0", [""]),
    ("cecill", "cecill-{v}", "cecill {v} licen[cs]e", "cecill {v}(?: 0)?", ["b", "c", "2 1"]),
    ("open government", "ogl-{v}", "open government licen[cs]e(?: version)? v?{v}(?: 0)?", "ogl uk {v} 0", ["1", "2", "3"]),
    ("open data commons", "odc-by-1", "open data commons attribution licen[cs]e", "odc by 1 0", [""]),
    ("dedication and licen", "pddl-1", "public domain dedication and licen[cs]e", "pddl 1 0", [""]),
    ("free art", "lal-1-3", "free art licen[cs]e(?: 1 3)?", "lal 1 3", [""]),
    ("latex project", "lppl-1-3", "latex project public licen[cs]e(?: version)?(?: 1 3[ac]?)?", "lppl 1 3[ac]", [""]),
    ("solderpad", "shl-{v}", "solderpad hardware licen[cs]e(?: version)? v?{v}", "shl {v}", ["0 5", "0 51", "2 1"]),
    ("cern open", "cern-ohl", "cern open hardware licen[cs]e", "cern ohl [psw] 2 0", [""]),
    ("freetype", "ftl", "freetype(?: project)? licen[cs]e", "ftl", [""]),
    ("libpng licen", "libpng-2", "libpng licen[cs]e(?: version)?(?: 2)?", "libpng 2 0", [""]),
    ("imagemagick", "imagemagick", "imagemagick licen[cs]e", "imagemagick", [""]),
    ("info zip", "info-zip", "info zip licen[cs]e", "info zip", [""]),
    ("sgi free", "sgi-b-2", "sgi free software licen[cs]e b(?: version)?(?: 2 0)?", "sgi b 2 0", [""]),
    ("universal permissive", "upl-1", "universal permissive licen[cs]e(?: upl)?(?: version)?(?: v?1 0)?", "upl 1 0", [""]),
    ("polyform", "polyform-{v}", "polyform {v} licen[cs]e(?: 1 0 0)?", "polyform {v} 1 0 0", ["noncommercial", "small business", "strict", "shield", "perimeter"]),
    ("parity public", "parity-7", "parity public licen[cs]e(?: 7 0 0)?", "parity 7 0 0", [""]),
    ("hippocratic", "hippocratic-2-1", "hippocratic licen[cs]e(?: version)?(?: 2 1)?", "hippocratic 2 1", [""]),
    ("json licen", "json", "json licen[cs]e", "json", [""]),
    ("openldap", "oldap-2-8", "openldap public licen[cs]e(?: version)?(?: 2 8)?", "oldap 2 8", [""]),
    ("rail", "openrail", "open ?rail(?: m)? licen[cs]e", "openrail", [""]),
    ("community licen", "llama-{v}", "llama {v} community licen[cs]e", "llama{v}", ["2", "3", "3 1", "3 2", "3 3"]),
    ("community data", "cdla-{v}", "community data licen[cs]e agreement {v}", "cdla {v} [12] 0", ["permissive", "sharing"]),
    ("nasa open", "nasa-1-3", "nasa open source (?:licen[cs]e )?agreement(?: version)?(?: 1 3)?", "nasa 1 3", [""]),
    ("nethack", "ngpl", "nethack general public licen[cs]e", "ngpl", [""]),
    ("non profit open", "nposl-3", "non profit open software licen[cs]e(?: version)?(?: 3 0)?", "nposl 3 0", [""]),
    ("attribution assurance", "aal", "attribution assurance licen[cs]e", "aal", [""]),
    ("wxwindows", "wxwindows", "wxwindows library licen[cs]e(?: version)?(?: 3 1)?", "wxwindows", [""]),
    ("erlang public", "erlpl-1-1", "erlang public licen[cs]e(?: version)?(?: 1 1)?", "erlpl 1 1", [""]),
    ("open publication", "opubl-1", "open publication licen[cs]e(?: v?1 0)?", "opubl 1 0", [""]),
]

BSD = "redistribution and use in source and binary forms"
MIT = "permission is hereby granted free of charge"
COPY = f"{MIT} to any person (?:or organi[sz]ation )?obtaining a copy of"
ISC = "permission to use copy modify(?: and)?(?: or)?(?: distribute)?(?: and sell)?"
ENDORSE = "(?:.{0,700}? to endorse or promote products)?"
FSF = "as published by the free software foundation (?:either )?version"
# Keyword, label, and sentences of the license's own text. Of rules that end at the same place the first one
# counts, and a longer match hides those inside it, so variants with more clauses come before plain ones.
NOTICES = [
    ("redistribution and use", "apache-1-1", f"{BSD} .{{0,1000}}?end user documentation included with the redistribution{ENDORSE}"),
    ("redistribution and use", "apache-1", f"{BSD} .{{0,1000}}?developed by the apache group{ENDORSE}"),
    ("redistribution and use", "bsd-4-clause", f"{BSD} .{{0,1000}}?all advertising materials mentioning features{ENDORSE}"),
    ("redistribution and use", "bsd-3-clause", f"{BSD} .{{0,1000}}?to endorse or promote products"),
    ("redistribution and use", "bsd-2-clause", f"{BSD} .{{0,500}}?redistributions in binary form must reproduce"),
    ("redistribution and use", "bsd-1-clause", f"{BSD} .{{0,200}}?redistributions of source code must retain .{{0,120}}?disclaimer this software is provided"),
    ("redistribution and use", "bsd", BSD),
    ("permission is hereby", "json", f"{COPY} .{{0,900}}?shall be used for good not evil"),
    ("permission is hereby", "ncsa", f"{COPY} .{{0,120}}?to deal with the software without restriction"),
    ("permission is hereby", "mit-0", f"{COPY} .{{0,400}}?furnished to do so the software is provided"),
    ("permission is hereby", "boost-1", f"{MIT} to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("permission is hereby", "ofl-1", f"{COPY} the font software"),
    ("permission is hereby", "unicode", f"{COPY} (?:the unicode )?data files"),
    ("permission is hereby", "mit", MIT),
    ("permission to use copy", "postgresql", f"{ISC} this software and its documentation for any purpose without fee and without a written agreement"),
    ("permission to use copy", "hpnd", f"{ISC} this software and its documentation"),
    ("permission to use copy", "bsd-0-clause", f"{ISC} this software for any purpose with or without fee is hereby granted the software is provided"),
    ("permission to use copy", "isc", ISC),
    ("origin of this software", "zlib", "the origin of this software must not be misrepresented"),
    ("free and unencumbered", "unlicense", "this is free and unencumbered software released into the public domain"),
    ("each contributor hereby", "apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("take away your freedom", "agpl-3", "designed to take away your freedom to share and change the works by contrast our general public licenses"),
    ("take away your freedom", "gpl-3", "designed to take away your freedom to share and change the works by contrast the gnu general public license"),
    ("take away your freedom", "gpl-2", "designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("take away your freedom", "lgpl-2-1", "designed to take away your freedom to share and change it by contrast the gnu general public licenses"),
    ("retain this notice you", "beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("published by the free", "gpl-2", f"gnu general public license {FSF} 2"),
    ("published by the free", "gpl-3", f"gnu general public license {FSF} 3"),
    ("published by the free", "lgpl-2", f"gnu library general public license {FSF} 2"),
    ("published by the free", "lgpl-2-1", f"gnu lesser general public license {FSF} 2 1"),
    ("published by the free", "lgpl-3", f"gnu lesser general public license {FSF} 3"),
    ("published by the free", "agpl-3", f"gnu affero general public license {FSF} 3"),
    ("foundation gives unlimited", "fsfullr", "the free software foundation gives unlimited permission to copy and or distribute it"),
    ("permitted in any medium", "fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("make a manual textbook", "gfdl", "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("semblance of artistic", "artistic-1-0", "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("given free software package", "artistic-2-0", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("by the openssl project", "openssl", "this product includes software developed by the openssl project"),
    ("includes php software", "php-3", "this product includes php software freely available from"),
    ("otherwise infringe that", "blueoak-1", "each contributor licenses you to do everything with this software that would otherwise infringe that contributor s copyright in it"),
    ("non production use", "busl-1-1", "the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("hosted or managed service", "elastic-2", "you may not provide the software to third parties as a hosted or managed service"),
    ("the right to sell the", "commons-clause", "the license does not grant to you the right to sell the software"),
    ("psf hereby grants", "psf-2", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("independent jpeg group", "ijg", "this software is based in part on the work of the independent jpeg group"),
    ("related or neighboring", "cc0-1", "has waived all copyright and related or neighboring rights"),
    ("unmodified copies of vim", "vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("any party s patent", "bsd-clear", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("forgiveness for yourself", "blessing", "may you do good and not evil may you find forgiveness for yourself and forgive others"),
    ("alter it and redistribute", "zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("promote the sale use", "x11", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("associated a work with", "cc0-1", "the person who associated a work with this deed has dedicated the work to the public domain"),
]

# Keyword, label, and address of the license's text, which counts like a grant.
ADDRESSES = [
    ("apache org licenses", "apache-{v}", "apache org licenses license {v}(?: 0)?", ["1 1", "2"]),
    ("gnu org licenses", "gpl-{v}", "gnu org licenses (?:old licenses )?gpl {v}(?: 0)?", ["1", "2", "3"]),
    ("gnu org licenses", "lgpl-{v}", "gnu org licenses (?:old licenses )?lgpl {v}(?: 0)?", ["2", "2 1", "3"]),
    ("gnu org licenses", "agpl-3", "gnu org licenses agpl(?: 3 0)?", [""]),
    ("gnu org licenses", "gfdl-{v}", "gnu org licenses (?:old licenses )?fdl {v}", ["1 1", "1 2", "1 3"]),
    ("mozilla org mpl", "mpl-{v}", "mozilla org mpl {v}", ["1 1", "2 0"]),
    ("eclipse org legal", "epl-{v} 0", "eclipse org legal epl (?:v{v}0|{v} 0)", ["1", "2"]),
    ("boost org license", "boost-1", "boost org license 1 0", [""]),
    ("opensource org license", "{v}", "opensource org licenses? {v}", ["mit", "isc", "zlib", "bsd 2 clause", "bsd 3 clause", "apache 2"]),
    ("creativecommons org licenses", "cc-{v}", "creativecommons org licenses {v} [1-4] [05]", ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]),
    ("creativecommons org publicdomain", "cc0-1", "creativecommons org publicdomain zero 1 0", [""]),
    ("scripts sil org", "ofl-1", "scripts sil org ofl", [""]),
    ("unlicense org", "unlicense", "unlicense org", [""]),
]

# Forms in order of weight: how the license is written, and the confidence in such a detection.
FORMS = [
    ("spdx licen[cs]e identifier {short}", 1.0),
    ("(?:licensed|released|distributed|available|published|provided|redistributed?|covered|used?) under "
     "(?:the )?(?:terms of )?(?:the )?{name}", 0.9),
    ("{name}", 0.6),
]
KEYWORDS = sorted({x[0] for x in LICENSES + NOTICES + ADDRESSES} | {"spdx"})
# Every signature holds one of these, so texts without any are passed over before they are reduced to words.
STEMS = ["licen", "spdx", "gpl", "cc[^0-9a-z]+by", "cc0", "bsd", "apache", "mozilla[^0-9a-z]+org", "eclipse[^0-9a-z]+org", "creative[^0-9a-z]*commons",
         "sil[^0-9a-z]+org", "permission", "permitted", "redistribut", "software", "copies[^0-9a-z]+of", "nasa[^0-9a-z]+open", "mulan[^0-9a-z]+psl",
         "semblance", "neighboring", "retain[^0-9a-z]+this", "forgiveness", "associated[^0-9a-z]+a", "take[^0-9a-z]+away", "non[^0-9a-z]+production"]


def rules(spark: SparkSession) -> DataFrame:
    """One row per rule, a few hundred in all: `rule`, `keyword`, `label`, `form`, `trust`, `pattern`."""
    made = []
    for keyword, label, name, short, versions in LICENSES:
        for version in versions:
            for form, (shape, trust) in enumerate(FORMS):
                pattern = shape.replace("{name}", name).replace("{short}", short).replace("{v}", version)
                made.append((len(made), "spdx" if form == 0 else keyword, label.replace("{v}", version.replace(" ", "-")), form, trust,
                             f" (?:{pattern})(?= )"))
    addresses = [(keyword, label.replace("{v}", v).replace(" ", "-"), address.replace("{v}", v))
                 for keyword, label, address, versions in ADDRESSES for v in versions]
    for keyword, label, pattern in NOTICES + addresses:
        made.append((len(made), keyword, label, 1, FORMS[1][1], f" (?:{pattern})(?= )"))
    return spark.createDataFrame(made, "rule int, keyword string, label string, form int, trust double, pattern string")


def detect(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All license detections of each text, and where the fixed phrases stand.

    Returns one row for each input row: the id, `n_words`; `n_base`, `first_word`, `last_word` and
    `base_labels` of the phrases; and `detections`, an array of (start, end, label, trust) in characters
    of the reduced text. Null and empty texts have no words and no detections. Rows that repeat an id
    are kept apart, and other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gate = "(?i)" + "|".join(STEMS)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    reduced = F.regexp_replace(F.translate(text, upper, upper.lower()), BETWEEN, " ")
    words = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(gate), F.concat(F.lit(" "), F.trim(reduced), F.lit(" "))).alias("words"))

    def places(phrase: str) -> Column:
        return F.coalesce(F.regexp_count("words", F.lit(f" {phrase}(?= )")).cast("long"), F.lit(0).cast("long"))

    def spaces(part: Column) -> Column:
        return (F.length(part) - F.length(F.replace(part, F.lit(" ")))).cast("long")

    def end(phrase: str, count: int) -> Column:
        """The first or last word of the first or last place of a phrase."""
        part = spaces(F.substring_index("words", f" {phrase} ", count))
        at = part if count > 0 else F.col("n_words") - part - len(phrase.split())
        return F.when(F.contains("words", F.lit(f" {phrase} ")), at)

    found = words.select(
        "*", reduce(Column.__add__, [places(p) for p in PHRASES]).alias("n_base"),
        F.least(*[end(p, 1) for p in PHRASES]).alias("first_word"),
        F.greatest(*[end(p, -1) for p in PHRASES]).alias("last_word"),
        F.array_sort(F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(x))
                                               for p, x in PHRASES.items()]))).alias("base_labels"),
        F.filter(F.array(*map(F.lit, KEYWORDS)), lambda k: F.contains("words", k)).alias("keywords"))
    per_text = ["row", "id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

    # Parts: the text before each match and the match itself, as lengths, so places are running sums.
    parts = F.arrays_zip(
        F.transform(F.split("words", F.col("pattern"), -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("words", F.col("pattern"), F.lit(0)), F.length).alias("length"))
    matches = (found.select("*", F.explode_outer("keywords").alias("keyword"))
               .join(F.broadcast(rules(df.sparkSession)), "keyword", "left")
               .select(*per_text, "rule", "label", "form", "trust", F.posexplode_outer(parts).alias("place", "part"))
               .select(*per_text, "rule", "label", "form", "trust", "place", "part.gap", "part.length")
               .where("length IS NOT NULL OR coalesce(place, 0) = 0"))
    so_far = Window.partitionBy("row", "rule").orderBy("place")
    spans = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
             .withColumn("start", F.col("end") - F.col("length")))
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), "form", "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = reduce(Column.__or__, [
        (F.col("form") >= form) & (F.max(F.when(F.col("form") <= form, F.col("end"))).over(before) >= F.col("end"))
        for form in range(len(FORMS))])
    kept = F.when(F.col("length").isNotNull() & ~F.coalesce(inside, F.lit(False)),
                  F.struct(F.col("start"), F.col("end"), F.col("label"), F.col("trust")))
    return (spans.withColumn("kept", kept).groupBy("row")
            .agg(*[F.first(c).alias(c) for c in per_text[1:]], F.array_sort(F.collect_list("kept")).alias("detections"))
            .drop("row").withColumnRenamed("id", id_col))
