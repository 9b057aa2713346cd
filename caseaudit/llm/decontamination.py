"""Search for benchmark items in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders. Windows of the resulting templates are joined by
hash, and a document matches an item only if its own values fill the item's slots consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.llm.common import BLANKS, fresh_name, texts, work_table

#: Words that are a unit after a number.
UNITS = [
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "ms", "min", "h", "kb", "mb", "gb", "tb", "w", "kw", "kwh", "v", "hz",
    "meters", "metres", "miles", "feet", "inches", "grams", "pounds", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks",
    "months", "years", "percent", "%", "dollars", "euros", "cents", "$", "€", "£", "degrees",
]
#: A benchmark of at most so many windows is broadcast; a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Offsets that differ by at most so many words can belong to one occurrence.
NEAR = 8


# The patterns below begin with what is rare in a text and look back from there, and none tries a long run of
# signs again from each of its places, so they take a time in proportion to any text.


def spaced(text: Column) -> Column:
    """``text`` with one space between its words and none around them."""
    return F.btrim(F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "))


def bare_text(text: Column) -> Column:
    """``text``, spaced, in lower case without punctuation at the end of its words."""
    return F.lower(F.regexp_replace(text, r"[.,;:!?)\"'](?<=[^ .,;:!?)\"'].)[.,;:!?)\"']*+(?![^ ])", ""))


#: Which words of a text are names, for each form in which its windows are compared: capitalised words inside
#: a sentence; none, which finds text in capitals; all capitalised words, which finds names that begin a sentence.
NAMES = {
    "inner": r"\p{Lu}(?<=[\p{Ll}0-9,;] \p{Lu})[^ ]*+",
    "none": None,
    "all": r"\p{Lu}(?<![^ ]\p{Lu})[^ ]*+",
}
#: The forms of a text: those of ``NAMES``, and its words without any placeholder.
FORMS = [*NAMES, "plain"]


def template_text(text: Column, form: str = "inner") -> Column:
    """``text``, spaced, with a template word for each of its words, which stay as many.

    A word that starts with a digit, after signs or currencies if any, is a number, and a unit right
    after one is a unit. ``form`` tells which words are names. All others are compared in lower case
    without punctuation at their end.
    """
    if form == "plain":
        return bare_text(text)
    bare = bare_text(F.regexp_replace(text, NAMES[form], "<name>") if NAMES[form] else text)
    numbered = F.regexp_replace(bare, r"[-+$€£(#0-9](?<![^ ].)(?:(?<=[0-9])|[-+$€£(#]*+[0-9])[^ ]*+", "<number>")
    units = "|".join(sorted(UNITS, key=len, reverse=True)).replace("$", r"\$")
    with_units = F.regexp_replace(numbered, rf"<number> (?:{units})(?![^ ])", "<number> <unit>")
    return F.when(text.rlike("[0-9]"), with_units).otherwise(bare)


def template_windows(docs: DataFrame, id_col: str, text_col: str, lengths: list[int], forms: list[str]) -> DataFrame:
    """``doc``, ``copy``, ``words`` (without placeholders), ``n_words``, ``templates`` (the words of each form) and ``hashes``.

    ``hashes`` has the window that starts at each word, for each of ``lengths`` and in it each of ``forms``.
    Where a text ends before its window does, the hash equals that of no full window. Texts without words are
    left out.
    """
    rows = texts(docs, id_col, text_col).where(F.btrim("text", F.lit(BLANKS)) != "").withColumn("text", spaced(F.col("text")))
    rows = rows.withColumns({form: F.split(template_text(F.col("text"), form), " ") for form in forms})
    rows = rows.withColumns({f"{form}_1": F.transform(form, lambda w: F.xxhash64(F.lit(FORMS.index(form)), w)) for form in forms})
    joined = lambda left, right, words: F.transform(left, lambda h, i: F.xxhash64(h, F.get(right, i + words)))
    powers = [1]
    while 2 * powers[-1] <= max(lengths):  # windows of 2, 4, 8 ... words from two halves each
        half = powers[-1]
        rows = rows.withColumns({f"{form}_{2 * half}": joined(f"{form}_{half}", F.col(f"{form}_{half}"), half) for form in forms})
        powers.append(2 * half)
    hashes = []
    for length in lengths:
        for form in forms:
            parts = [p for p in reversed(powers) if length & p]
            window, words = F.col(f"{form}_{parts[0]}"), parts[0]
            for part in parts[1:]:
                window, words = joined(window, F.col(f"{form}_{part}"), words), words + part
            hashes.append(window)
    return rows.select("doc", "copy", F.split(bare_text(F.col("text")), " ").alias("words"), F.size(f"{forms[0]}_1").alias("n_words"), F.array(*forms).alias("templates"), F.concat(*hashes).alias("hashes"))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 8, min_cover: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc``, ``copy`` (hash of the text), ``item``, ``cover`` (the share of the item's
    template windows found in the document) and ``changed_slots`` (numbers, names or units that
    differ). A pair counts from ``min_cover`` on, if each value in the item's slots is always
    replaced by the same value within an occurrence. Items of fewer than ``window`` words are one window. Texts that are null or without words match nothing; repeated rows count once.
    """
    items = template_windows(benchmark, item_col, item_text_col, [*range(1, window + 1)], FORMS).select(
        F.col("doc").alias("item"), F.col("copy").alias("item_copy"), "n_words", "templates", F.posexplode_outer("hashes").alias("k", "hash"),
    )
    items = items.select(
        "*", F.greatest(F.lit(1), F.col("n_words") - (window - 1)).alias("n_windows"), F.expr("k % n_words").alias("item_at"),
        F.expr(f"k div n_words % {len(FORMS)}").cast("int").alias("form"), F.expr(f"k div n_words div {len(FORMS)} + 1").alias("length"), F.get("templates", F.lit(FORMS.index("plain"))).alias("item_words"),
    ).where(f"item_at < n_windows and length = least(n_words, {window})")
    items = items.withColumn("template", F.slice(F.get("templates", F.col("form")), F.col("item_at") + 1, window))
    slots = F.filter(F.sequence(F.lit(1), F.size("template")), lambda i: F.get("template", i - 1).isin("<number>", "<name>", "<unit>"))
    slots = F.transform(slots, lambda i: F.struct(i.alias("at"), F.get("item_words", F.col("item_at") + i - 1).alias("value")))
    items = items.select("item", "item_copy", "n_words", "n_windows", "item_at", "form", "hash", "length", slots.alias("slots"))
    # Few words besides placeholders say little, so such windows of short items or with all names only count unchanged.
    vague = (F.size("slots") * 2 > F.col("length")) & ((F.col("n_words") < window) | (F.col("form") == FORMS.index("all")))
    items = work_table(items.where(~vague), "benchmark")
    hashes = items.select("hash").distinct()
    if items.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    short = sorted(r["n_words"] for r in items.where(F.col("n_words") < window).select("n_words").distinct().collect())

    # An outer explode, as a plain one would compute the windows a second time to look for empty arrays.
    found = template_windows(docs, id_col, text_col, [window, *short], FORMS if short else [*NAMES])
    found = found.select("doc", "copy", "words", "n_words", F.posexplode_outer("hashes").alias("k", "hash")).join(hashes, "hash", "left_semi")
    found = found.withColumn("at", F.expr("k % n_words"))
    found = found.select("doc", "copy", "at", "hash", F.slice("words", F.col("at") + 1, window).alias("here")).distinct()
    pairs = found.join(items, "hash").select(
        "doc", "copy", "item", "item_copy", "n_windows", "item_at", "form", (F.col("at") - F.col("item_at")).alias("offset"),
        F.transform("slots", lambda s: F.struct(s["value"].alias("value"), F.get("here", s["at"] - 1).alias("now"))).alias("slots"),
    )
    return _consistent(pairs, min_cover)


def _consistent(pairs: DataFrame, min_cover: float) -> DataFrame:
    """The pairs with a reading that covers enough of the item and replaces each value by one other.

    A window can stand in an item or document several times with different values, so that not all its
    places belong to one occurrence. A reading takes the places at one offset between document and item, at
    offsets near each other (words were added or left out), or all. Of several places of an item's window it
    takes the one at the offset that most of the item's windows share; one reading prefers unchanged values.
    Each is tried with and without the windows in which words that begin a sentence are names.
    """
    pair = ["doc", "copy", "item", "item_copy"]
    every = F.col("form") == FORMS.index("all")
    places = pairs.repartition(*pair).groupBy(*pair, "item_at", "offset").agg(
        F.first("n_windows").alias("n_windows"), F.min_by("slots", F.when(~every, F.col("form"))).alias("strict"),
        F.max_by("slots", F.struct(every, -F.col("form"))).alias("free"))
    places = places.select(*pair, "item_at", "offset", "n_windows", F.posexplode(F.array("strict", "free")).alias("names", "slots")).where("slots is not null")
    places = places.withColumn("support", F.count(F.lit(1)).over(Window.partitionBy(*pair, "offset", "names")))
    near = F.floor(F.col("offset") / NEAR)
    reading = lambda kind, key: F.struct("names", F.lit(kind).alias("kind"), key.cast("long").alias("key"))
    unchanged = F.forall("slots", lambda s: s["value"] == s["now"])
    preferred = F.struct((F.col("reading.kind") == "unchanged") & unchanged, F.col("support"), -F.col("offset"))
    readings = F.array(
        reading("all", F.lit(0)), reading("offset", F.col("offset")), reading("near", near), reading("near", near + 1),
        reading("unchanged", F.lit(0)),
    )
    places = places.withColumn("reading", F.explode(readings))
    windows = places.groupBy(*pair, "reading", "item_at").agg(
        F.first("n_windows").alias("n_windows"), F.max_by("slots", preferred).alias("slots"))
    read = windows.groupBy(*pair, "reading").agg(
        (F.count(F.lit(1)) / F.first("n_windows")).alias("cover"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    read = read.where((F.col("cover") >= min_cover) & (F.size("slots") == F.size(F.array_distinct("slots.value"))))
    changed = F.size(F.filter("slots", lambda s: s["value"] != s["now"])).cast("long")
    best = read.groupBy(*pair).agg(F.max(F.struct("cover", (-changed).alias("kept"))).alias("best"))
    return best.select("doc", "copy", "item", "best.cover", (-F.col("best.kept")).alias("changed_slots"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` without the documents that ``benchmark_matches`` pairs with an item."""
    hits = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col, **rules).select("doc", "copy").distinct()
    doc, copy = fresh_name(docs, "doc"), fresh_name(docs, "copy")
    hits = hits.toDF(doc, copy)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.join(hits, docs[id_col].eqNullSafe(hits[doc]) & (F.xxhash64(text) == hits[copy]), "left_anti")
