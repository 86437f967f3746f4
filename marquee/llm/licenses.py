"""Find the licence that covers each page or file.

Texts are compared with templates by the cosine of their TF-IDF vectors: whole texts with the
full texts of licences, and the words around a mention of a licence with the usual ways to name
one. A page without a statement of its own inherits the licence of the nearest directory above
it that has one: from a licence file or the directory's own page.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import written

_CC = (("BY", "by", "attribution"), ("BY-SA", "by sa", "attribution sharealike"), ("BY-ND", "by nd", "attribution noderivatives"),
       ("BY-NC", "by nc", "attribution noncommercial"), ("BY-NC-SA", "by nc sa", "attribution noncommercial sharealike"),
       ("BY-NC-ND", "by nc nd", "attribution noncommercial noderivatives"))
#: Licences, the words that tell each in a notice (without words common in notices, such as "the" and "free"), and its versions.
NAMES = (
    ("MIT", ("mit license", "expat license"), ()),
    ("Apache", ("apache license",), ("1", "1.1", "2")),
    ("GPL", ("gnu general public license", "gnu gpl", "gpl license"), ("1", "2", "3")),
    ("LGPL", ("gnu lesser general public license", "gnu library general public license", "lgpl license"), ("2", "2.1", "3")),
    ("AGPL", ("gnu affero general public license", "agpl license"), ("1", "3")),
    ("GFDL", ("gnu documentation license", "gfdl license"), ("1.1", "1.2", "1.3")),
    ("MPL", ("mozilla public license", "mpl license"), ("1", "1.1", "2")),
    ("EPL", ("eclipse public license", "epl license"), ("1", "2")),
    ("EUPL", ("european union public license", "eupl license"), ("1.1", "1.2")),
    ("CDDL", ("common development distribution license", "cddl license"), ("1", "1.1")),
    ("BSL", ("boost license", "bsl license"), ("1",)),
    ("Artistic", ("artistic license",), ("1", "2")),
    ("BSD", ("bsd license",), ()),
    ("BSD-2-Clause", ("bsd 2 clause license", "bsd two clause license", "simplified bsd license", "freebsd license"), ()),
    ("BSD-3-Clause", ("bsd 3 clause license", "bsd three clause license", "new bsd license", "modified bsd license", "revised bsd license"), ()),
    ("ISC", ("isc license",), ()),
    ("Zlib", ("zlib license",), ()),
    ("WTFPL", ("wtfpl license", "fuck want public license"), ()),
    ("Unlicense", ("unlicense",), ()),
    ("CC0-1.0", ("cc0", "cc0 1", "creative commons zero license", "creative commons zero 1"), ()),
    *((f"CC-{kind}", (f"cc {short} license", f"creative commons {long} license"), ("1", "2", "2.5", "3", "4")) for kind, short, long in _CC),
)
_ACRONYMS = "gpl|gfdl|eupl|cddl|wtfpl|unlicense|cc0"
_UNDER = r"under (?:the )?(?:terms of )?(?:the )?(?:mit|bsd|apache|isc|mozilla|mpl|epl|zlib|artistic)\b"
#: Texts without any of these state no licence and aren't taken apart.
_HINTS = rf"(?i)licen[cs]|permission|redistribut|public domain|{_ACRONYMS}|creative\W{{1,3}}commons|\bcc\W?by\b|{_UNDER}"
#: What a notice turns on, in the words of a text parted by single spaces; ``|`` ends a sentence.
_TURNS_ON = rf"(?:[^ |]*(?:licen[cs]|{_ACRONYMS})[^ |]*|creative commons|cc by|{_UNDER})"
_NOTICE = rf"(?:[^ |]+ ){{0,10}}?{_TURNS_ON}(?: [^ |]+){{0,12}}"
_DENIED = r"(?:^| )(?:not|never|neither|nor|cannot|[a-z]+n t)(?: [^ ]+){0,3}? (?:licen[cs]|releas|distribut|publish|available|under |cover|govern)"
_NEXT_NAME = (r" (?:and or|or|and) (?=(?:the |a )?(?:mit|apache|gnu|[al]?gpl|gfdl|mozilla|mpl|eclipse|epl|eupl|cddl|boost|bsl|artistic|"
              r"bsd|isc|zlib|wtfpl|creative|cc|cc0|unlicense)\b)")
#: Files whose notice holds for their directory: licence files, directory pages, and the files of a
#: LICENSES directory for the one above it.
_DIRECTORY_FILE = r"(?i)/((un)?licen[cs]e[^/]*|copying[^/]*|notice[^/]*|licen[cs]es/[^/]+|(index)?(\.[a-z]+)?)$"


def plain_words(text: Column) -> Column:
    """Lower-case words parted by single spaces, without markup; ``|`` ends sentences and blocks.

    Versions are plain numbers: ``v2.0`` and ``2`` are equal.
    """
    for pattern, new in ((r"</?(?:p|div|br|li|h[1-6]|t[dr]|title|ul|article)\b[^<>]*+>|[.!?;](?=\s|$)|\n\s*\n", " | "), (r"<[^<>]*+>", " "),
                         (r"licence", "license"), (r"(share|non|no)[ -](?=alike|commercial|deriv)", "$1"), (r"v(?=[0-9])", " "),
                         (r"(?<=[0-9])\.0(?![0-9])|(?<![0-9])\.|\.(?![0-9])|[^a-z0-9.|]+", " "), (r" {2,}", " ")):
        text = F.regexp_replace(F.lower(text) if new == " | " else text, pattern, new)
    return F.trim(text)


def license_texts() -> dict[str, str]:
    """The texts of common licences. The AGPL is the GPL with one more section."""
    folder = files("marquee.llm") / "license_texts"
    texts = {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in folder.iterdir() if x.name.endswith(".txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"] + texts["AGPL-3.0"]
    return dict(sorted(texts.items()))


def license_notices() -> list[tuple[str, str]]:
    """Every licence and version with each wording that names it."""
    return [(name + (f"-{version}" + ".0" * ("." not in version) if version else ""), f"{words} {version}".strip())
            for name, wordings, versions in NAMES for version in ("", *versions) for words in wordings]


def _similar(texts: DataFrame, templates: list[tuple[str, str]], least: float, whole: bool) -> DataFrame:
    """``id, part, license, similarity`` where the cosine of a text and a template is ``least`` or more.

    ``texts`` has ``id, part, words``. With ``whole``, words that no template has count towards the
    length of a text's vector; else they are left out.
    """
    spark = texts.sparkSession
    split = F.filter(F.split("words", " "), lambda x: ~x.isin("", "|"))
    counts = [Counter(r.terms) for r in spark.createDataFrame(templates, "license string, text string").coalesce(1)
              .select(plain_words(F.col("text")).alias("words")).select(split.alias("terms")).collect()]
    held = Counter(term for count in counts for term in count)
    idf = {term: math.log((1 + len(counts)) / n) for term, n in held.items()}
    vectors = [{term: (1 + math.log(n)) * idf[term] for term, n in count.items()} for count in counts]
    known = spark.createDataFrame(
        [(k, name, term, x / math.hypot(*vector.values())) for k, ((name, _), vector) in enumerate(zip(templates, vectors)) for term, x in vector.items()],
        "template int, license string, term string, weight double")
    unknown = math.log(1 + len(counts)) if whole else 0.0
    rarity = spark.createDataFrame(list(idf.items()), "term string, idf double")
    terms = texts.select("id", "part", F.explode(split).alias("term")).groupBy("id", "part", "term").agg(F.count("*").alias("n"))
    # Both sides of the broadcasts are the fixed templates.
    weighed = (terms.join(F.broadcast(rarity), "term", "left" if whole else "inner")
               .withColumn("w", (1 + F.log("n")) * F.coalesce("idf", F.lit(unknown))))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id", "part")))
    return (weighed.withColumn("length", length).join(F.broadcast(known), "term")
            .groupBy("id", "part", "template", "license").agg((F.sum(F.col("w") * F.col("weight")) / F.first("length")).alias("similarity"))
            .where(F.col("similarity") >= least).groupBy("id", "part")
            .agg(F.max(F.struct(F.round("similarity", 9).alias("similarity"), F.negate("template").alias("order"), "license")).alias("best"))
            .select("id", "part", "best.license", "best.similarity"))


def stated_licenses(pages: DataFrame, least: float = 0.8) -> DataFrame:
    """The licences of each row of ``id, text`` that states any.

    Returns ``id, license, similarity, others``: the most similar licence, and what else the text
    is offered under. A text that is a licence's own text states that one alone. Notices that say what
    a text is not licensed under don't count. A licence named without its version comes without one.
    """
    spark = pages.sparkSession
    words = written(pages.where(F.col("text").rlike(_HINTS)).select("id", plain_words(F.col("text")).alias("words"))
                    .withColumn("part", F.monotonically_increasing_id()), "license-hints")
    full = _similar(words, list(license_texts().items()), least, whole=True).withColumn("full", F.lit(True))
    said = words.select("id", F.explode(F.regexp_extract_all("words", F.lit(_NOTICE), F.lit(0))).alias("said"))
    parts = (said.where(~F.col("said").rlike(_DENIED)).distinct().select("id", F.explode(F.split("said", _NEXT_NAME)).alias("words"))
             .withColumn("part", F.xxhash64("words")))
    found = full.unionByName(_similar(parts, license_notices(), least, whole=False).withColumn("full", F.lit(False)))
    all_of = F.collect_set(F.when(~F.col("full"), F.col("license")))
    return (found.groupBy("id").agg(F.max(F.struct("full", "similarity", F.length("license"), "license")).alias("best"), all_of.alias("named"))
            .select("id", "best.license", "best.similarity", F.when(F.col("best.full"), F.array().cast("array<string>")).otherwise(
                F.array_sort(F.filter("named", lambda x: (x != F.col("best.license")) & ~F.exists("named", lambda y: F.startswith(y, F.concat(x, F.lit("-")))))))
                .alias("others")))


def page_path(url: Column) -> Column:
    """Host and path of a URL (or a plain path), without query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), r"[?#].*$", "")


def licenses(pages: DataFrame, least: float = 0.8, id_col: str = "page_id", path_col: str = "url",
             text_col: str = "html") -> DataFrame:
    """The licence that covers each row of ``pages``.

    Returns the id, ``license``, ``similarity`` to its text or name, ``basis`` (``stated`` or
    ``inherited``), ``license_path`` (the directory it comes from, if inherited) and ``others`` (further
    licences that the same text is offered under); all but the id are NULL where no licence is found.
    Rows that share an id share their notices. NULL texts state nothing and NULL paths inherit nothing.
    """
    rows = pages.select(F.col(id_col).alias("id"), page_path(F.col(path_col)).alias("path"),
                        F.col(text_col).alias("text"))
    stated = stated_licenses(rows.where("id is not null").select("id", "text"), least=least)
    known = rows.select("id", "path").join(stated, "id", "left")
    steps = F.split("path", "/")
    depths = F.when(F.size(steps) > 1, F.sequence(F.lit(1), F.size(steps) - 1)).otherwise(F.array(F.lit(1)))
    above = known.where("license is null and path is not null").select(
        "id", "path", F.explode(depths).alias("depth"), steps.alias("steps")).select(
        "id", "path", "depth", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/").alias("directory"))
    holders = (known.where(F.col("license").isNotNull() & F.col("path").rlike(_DIRECTORY_FILE))
               .groupBy(F.regexp_replace("path", r"(/(?i:licen[cs]es))?/[^/]*$", "").alias("directory"))
               .agg(F.max(F.struct("similarity", "license", "others")).alias("best")))
    inherited = (above.join(holders, "directory").groupBy("id", "path")
                 .agg(F.max(F.struct("depth", "directory", "best")).alias("near"))
                 .select(F.col("id").alias("of"), F.col("path").alias("at"), "near"))
    return (known.join(inherited, (F.col("id") == F.col("of")) & (F.col("path") == F.col("at")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("license", "near.best.license").alias("license"),
                    F.coalesce("similarity", "near.best.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), "stated").when(F.col("near").isNotNull(), "inherited").alias("basis"),
                    F.col("near.directory").alias("license_path"), F.coalesce("others", "near.best.others").alias("others")))
