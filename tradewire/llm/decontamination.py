"""Documents that contain benchmark items, also with other numbers, names or units.

Texts are reduced to templates: a number, a name (a capitalised word within a
sentence) and a unit of measurement behind a number each become a typed
placeholder. Windows of template words are hashed and joined with those of the
benchmark. A hit counts only if its slots are consistent: within the item, the
same value must stand for the same value everywhere, as it does when a question
was given new parameters and not when texts merely share a pattern. Words that were
put in or left out shift the rest of a copy, so hits at neighbouring shifts add up.

Defined cases: null and empty texts contain nothing; an item shorter than a window
counts only where it fills whole sentences or lines, so "Yes" is found as an answer and
not within a sentence; windows of placeholders alone match any list of numbers or names and are not
searched; repeated rows get equal answers; an empty benchmark or table gives no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.storage import doc_id, row_key, small_side, stored
from tradewire.sources.tables import read_table

#: Units of measurement and currencies, as written behind a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms oz lb lbs "
         "pound pounds ton tons ml l liter liters litre litres s sec second seconds min minute minutes h hour hours day "
         "days week weeks month months year years meter meters metre metres kilometer kilometers kilometre kilometres "
         "percent dollar dollars euro euros cent cents kmh mph w kw mw v kv hz khz mhz ghz").split()

NUMBER, NAME, UNIT = "0", "1", "2"  # placeholders: in a template every other number is 0 as well
_NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"
_NAME = r" (?<=[\p{Ll}0,;:] )\p{Lu}\p{Ll}[\p{L}\p{M}]*"
_UNIT = r"(?i)(?<=0[ -]?)(?:" + "|".join(UNITS) + r")(?![\p{L}\p{M}\p{Nd}])"


def _words(text: Column) -> Column:
    """Runs of letters and digits; an empty one comes first if the text starts otherwise."""
    return F.split(text, r"[^\p{L}\p{M}\p{N}]+")


def _plain(text: Column) -> Column:
    """The words as written, each at its template word's place."""
    return _words(F.regexp_replace(text, r"(?<=\p{Nd})[.,](?=\p{Nd})", ""))


def _template(text: Column) -> Column:
    """The words with a placeholder for each number, name and unit."""
    numbers = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, _NUMBER, NUMBER), _NAME, " " + NAME), _UNIT, UNIT)
    return _words(F.lower(F.when(text.rlike(r"\p{Nd}"), numbers).otherwise(F.regexp_replace(text, _NAME, " " + NAME))))


def _windows(docs: DataFrame, words: str, sizes: list[int]) -> DataFrame:
    """``docs`` with a row for each position ``at`` and window ``size``, and the window's ``hash``."""
    placed = docs.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - min(sizes), F.lit(0)))))
    hashes = [F.when(F.col("at") + n <= F.size(words), F.xxhash64(*[F.get(words, F.col("at") + k) for k in range(n)]))
              for n in sizes]
    if len(sizes) == 1:
        found = placed.withColumns({"size": F.lit(sizes[0]), "hash": hashes[0]})
    else:
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("size"), h.alias("hash")) for n, h in zip(sizes, hashes)]))
        found = placed.withColumn("_w", each).select("*", "_w.size", "_w.hash")
    return found.where("hash is not null")


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _items(benchmark: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$", "")
    return benchmark.select("item_id", _plain(text).alias("_item_words"), _template(text).alias("_template")).distinct()


def _item_windows(items: DataFrame, window: int, min_literal: int) -> DataFrame:
    """All windows of the items that hold an ordinary word; ``rich`` ones hold ``min_literal``.

    An item's first word may be a name where the document goes on before it, so its first window has both forms.
    """
    sized = items.where("_template[0] != ''").withColumn("_size", F.least(F.size("_template"), F.lit(window)))
    named = (sized.where(F.get("_item_words", F.lit(0)).rlike(r"^\p{Lu}\p{Ll}"))
             .withColumn("_template", F.concat(F.array(F.lit(NAME)), F.slice("_template", 2, F.col("_size") - 1))))
    found = _windows(sized.unionByName(named), "_template", list(range(1, window + 1))).where(F.col("size") == F.col("_size"))
    literal = F.size(F.filter(F.slice("_template", F.col("at") + 1, F.col("size")), lambda w: ~_is_slot(w)))
    return (found.where(literal > 0)
            .select("item_id", "size", F.col("at").alias("item_at"), "hash", (literal >= min_literal).alias("rich")))


def _places(hits: Column) -> Column:
    """Places ``i`` in the item and ``j`` in the document of all words in the hit windows."""
    placed = F.flatten(F.transform(hits, lambda h: F.transform(
        F.sequence(h["item_at"], h["item_at"] + h["size"] - 1), lambda i: F.struct(i.alias("i"), (i + h["shift"]).alias("j")))))
    return F.array_distinct(placed)


def _values(slots: Column, item_words: Column, doc_words: Column) -> Column:
    """The different pairs of an item's and a document's value.

    A slot that took or lost words, as by a longer name, lies at two places and has no single value.
    """
    clear = F.filter(slots, lambda p: F.size(F.filter(slots, lambda q: q["i"] == p["i"])) == 1)
    return F.array_distinct(F.transform(clear, lambda p: F.struct(
        F.lower(F.get(item_words, p["i"])).alias("item"), F.lower(F.get(doc_words, p["j"])).alias("doc"))))


def _consistent(values: Column) -> Column:
    """True if equal item values have equal document values."""
    return F.size(F.array_distinct(F.transform(values, lambda p: p["item"]))) == F.size(values)


def _telling(places: Column, slots: Column, values: Column, min_literal: int) -> Column:
    """True if the hits hold enough ordinary words, or else the item's own values."""
    ordinary = F.size(F.array_distinct(places["i"])) - F.size(F.array_distinct(slots["i"]))
    return (ordinary >= min_literal) | F.forall(values, lambda p: p["item"] == p["doc"])


def _add_up(shifts: DataFrame, reach: int) -> DataFrame:
    """``hits`` of each shift alone, and those of all shifts that follow each other within ``reach`` words.

    An item's window that is hit at several shifts counts at the one with most hits.
    """
    in_pair = Window.partitionBy("_doc", "_text", "item_id").orderBy("shift")
    far = F.coalesce(F.col("shift") - F.lag("shift").over(in_pair) > reach, F.lit(False))
    near = (shifts.withColumn("_far", far.cast("int")).withColumn("_near", F.sum("_far").over(in_pair))
            .groupBy("_doc", "_text", "item_id", "_near")
            .agg(F.sort_array(F.collect_list(F.struct(F.size("hits").alias("n"), "hits")), asc=False)["hits"].alias("_each")))
    union = F.aggregate("_each", F.get("_each", F.lit(0)), lambda known, more: F.concat(
        known, F.filter(more, lambda h: ~F.array_contains(known["item_at"], h["item_at"]))))
    both = F.when(F.size("_each") == 1, F.col("_each")).otherwise(F.concat("_each", F.array(union)))
    return near.select("_doc", "_text", "item_id", F.explode(both).alias("hits"))


def _has_stretch(hits: Column, windows: int) -> Column:
    """True if so many successive windows of the item follow each other in the document."""
    run = found = F.transform(hits, lambda h: F.struct(h["item_at"].alias("at"), h["shift"].alias("shift")))
    for n in range(1, windows):
        run = F.array_intersect(run, F.transform(found, lambda f: F.struct((f["at"] - n).alias("at"), f["shift"].alias("shift"))))
    return F.size(run) > 0


def _stands_alone(text: Column, template: Column) -> Column:
    """True if the template's words, in this form, begin and end a sentence or line of the text."""
    gap, stop = r"[^\p{L}\p{M}\p{N}]", r"\n.!?:;…"
    forms = F.transform(template, lambda w: F.when(w == NUMBER, F.lit(_NUMBER)).when(w == NAME, F.lit(r"\p{L}[\p{L}\p{M}]*"))
                        .when(w == UNIT, F.lit(r"[\p{L}\p{M}]+")).otherwise(w))
    return F.regexp_like(text, F.concat(F.lit(rf"(?iu)(?:^|[{stop}]){gap}*"), F.array_join(forms, f"{gap}+"),
                                        F.lit(rf"(?:$|[^\p{{L}}\p{{M}}\p{{N}}{stop}]*(?:[{stop}]|$))")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_literal: int = 5,
                       min_share: float = 0.3, min_stretch: int = 11) -> DataFrame:
    """One row for each document row and benchmark item that it contains.

    Returns ``_doc`` and ``_text`` (the row's key), ``item_id``, ``share`` of the
    item's searchable windows found in one stretch of the document, and
    ``verbatim``: whether the whole item stands there word for word. A pair
    counts from ``min_share`` on, or with ``min_stretch`` successive template
    words of the item. Hits with fewer than ``min_literal`` ordinary words count
    only if their numbers, names and units are the item's own. Documents are
    searched at every word, so it does not matter where in them an item begins.
    """
    items = stored(_items(benchmark))
    windows = stored(_item_windows(items, window, min_literal))
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect()) or [window]  # a few numbers
    keyed = docs.select("text", *[c.alias(k) for k, c in row_key().items()])

    shift = (F.col("at") - F.col("item_at")).alias("shift")
    words = keyed.select("_doc", "_text", _template(F.col("text")).alias("_words"))
    shifts = stored(_windows(words, "_words", sizes).select("_doc", "_text", "at", "size", "hash")
                    .join(small_side(windows), ["size", "hash"]).select("_doc", "_text", "item_id", "item_at", "size", "rich", shift)
                    .groupBy("_doc", "_text", "item_id", "shift")
                    .agg(F.collect_set(F.struct("item_at", "size", "shift", "rich")).alias("hits")))
    totals = windows.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("_total"), F.countDistinct(F.when(F.col("rich"), F.col("item_at"))).alias("_rich"))
    # Where numbers and names prevail, the few windows with many ordinary words may speak for the item.
    rich = F.size(F.filter("hits", lambda h: h["rich"])) / F.greatest("_rich", F.lit(1))
    share = F.least(F.greatest(F.size("hits") / F.col("_total"), rich), F.lit(1.0))
    enough = (F.col("share") >= min_share) | _has_stretch(F.col("hits"), min_stretch - window + 1)
    likely = stored(_add_up(shifts, window).join(totals, "item_id").withColumn("share", share).where(enough))
    texts = (keyed.join(small_side(stored(likely.select("_doc", "_text").distinct())), ["_doc", "_text"], "left_semi")
             .dropDuplicates(["_doc", "_text"]).select("_doc", "_text", "text", _plain(F.col("text")).alias("_doc_words")))
    checked = (likely.join(items, "item_id").join(texts, ["_doc", "_text"])
               .where((F.size("_template") >= window) | _stands_alone(F.col("text"), F.col("_template")))
               .withColumn("_places", _places(F.col("hits")))
               .withColumn("_slots", F.filter("_places", lambda p: _is_slot(F.get("_template", p["i"]))))
               .withColumn("_values", _values(F.col("_slots"), F.col("_item_words"), F.col("_doc_words")))
               .where(_consistent(F.col("_values")) & _telling(F.col("_places"), F.col("_slots"), F.col("_values"), min_literal)))
    begin = F.get("hits", F.lit(0))["shift"]
    own = F.slice("_doc_words", F.greatest(begin, F.lit(0)) + 1, F.size("_item_words"))
    same = F.lower(F.array_join(own, " ")) == F.lower(F.array_join("_item_words", " "))
    return (checked.groupBy("_doc", "_text", "item_id")
            .agg(F.max("share").alias("share"), F.max(same).alias("verbatim")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    found = stored(find_contamination(docs, benchmark, **limits).select("_doc", "_text").distinct())
    return docs.withColumns(row_key()).join(small_side(found), ["_doc", "_text"], "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                               read_table(spark, root, "benchmark"))
    return found.select(doc_id().alias("doc_id"), "item_id", "share", "verbatim")
