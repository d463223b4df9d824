"""Detect benchmark questions in documents, including copies with changed numbers, names or units.

A text's *template* is its lowercased words, with each number, unit and capitalised word replaced
by a typed placeholder. Sliding windows over document templates are hash-joined to the benchmark's
windows, and windows that align an item at the same offset in a text form a *match*. Placeholder
substitutions must be consistent: each item value maps to one text value, and names stay distinct.

Each text has three variants, identified by the ``reading`` column. Besides the word-level template,
a plain-word variant finds verbatim copies regardless of content. The third collapses each run of
number words or name words into a single *slot*, so a replacement may have more or fewer words.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from brickyield.llm.documents import join_by_digest, text_digest, sanitized_text
from brickyield.operators.joins import join_lookup
from brickyield.sources.scratch import materialize

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"
PLAIN, BY_WORD, BY_RUN = READINGS = range(3)
NUMBER_WORDS = """
    two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
    thousand million billion
""".split()
SCALE_WORDS = NUMBER_WORDS[NUMBER_WORDS.index("hundred") :]
# Units of length, weight, volume, time and currency, followed by miscellaneous units.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupees
    percent degree degrees mph kph
""".split()
# Numbers may contain separators; all other words start with a letter. Neither includes signs.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}0-9]*+|[0-9]++(?:[.,][0-9]++)*+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for benchmark leak detection.

    A match consists of windows of ``window`` slots and must cover ``min_words`` words of an item,
    or all of a shorter item. A match with substituted values also needs ``min_literals``
    non-placeholder words, or it is too generic. The benchmark is broadcast if it has at most
    ``broadcast_windows`` windows (about 250 bytes each); otherwise a shuffle join is used, with
    the same result.
    """

    window: int = 8
    min_words: int = 13
    min_literals: int = 3
    broadcast_windows: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per occurrence of a benchmark item in each distinct text, keyed by ``digest``.

    ``first_word`` and ``last_word`` are zero-based. ``verbatim_words`` counts the ``matched_words``
    in windows with unchanged values; enough of them are a leak even if other values conflict.
    Matching ignores case and punctuation. Null or empty texts and items never match. Items with
    identical words are deduplicated, keeping the lowest id.
    """
    index = materialize(_build_benchmark_windows(benchmark, config), "benchmark")
    window_counts = index.groupBy("reading", "width").count().collect()
    widths = [
        sorted(row.width for row in window_counts if row.reading == variant)
        for variant in READINGS
    ]
    texts = docs.select(text_digest().alias("digest"), _extract_words().alias("words"))
    variant_widths = lit(widths).cast("array<array<int>>")[col("reading")]
    windows = _build_windows(
        _build_template_variants(texts, lit(True)).withColumn(
            "width", explode(variant_widths)
        )
    )
    windows = windows.select("digest", "key", "position", "values", "bounds")
    if sum(row["count"] for row in window_counts) <= config.broadcast_windows:
        hits = windows.join(broadcast(index), "key")
    else:
        salt_columns = ["digest", "position"]
        hits = join_lookup(
            windows, index, ["key"], spread_by=salt_columns, repeated_keys=True
        )

    # Each group has at most one distinct row per window of its item.
    covered_words = sequence(array_min("item_bounds"), array_max("item_bounds") - 1)
    offset = expr("position - item_position")
    is_verbatim = col("values") == col("item_values")
    matches = hits.groupBy(
        "digest", "item_id", "item", "item_words", "reading", offset
    ).agg(
        F.min(array_min("bounds")).alias("first_word"),
        F.max(array_max("bounds") - 1).alias("last_word"),
        size(_union_arrays(covered_words)).alias("matched_words"),
        size(_union_arrays(when(is_verbatim, covered_words))).alias("verbatim_words"),
        _union_arrays(_align_slots()).alias("slots"),
        expr("array(min(item_bounds[0]), max(item_bounds[width - 1])) AS edges"),
    )
    required_words = least("item_words", lit(config.min_words))
    is_leak = (col("verbatim_words") >= required_words) | (
        (col("matched_words") >= required_words)
        & (_count_literals(col("slots.kind")) >= config.min_literals)
        & _is_consistent(_extract_substitutions())
    )
    return _places(matches.filter(is_leak))


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``leaked_items`` count and the maximum ``matched_words``."""
    leak_stats = (
        find_leaks(docs, benchmark, config)
        .groupBy("digest", "item_id")
        .agg(F.max("matched_words").alias("words"))
        .groupBy("digest")
        .agg(count("*").alias("leaked_items"), F.max("words").alias("matched_words"))
    )
    flagged = join_by_digest(docs, materialize(leak_stats, "leaks"), "left")
    counts = {
        name: coalesce(name, lit(0)) for name in ("leaked_items", "matched_words")
    }
    return flagged.withColumns({"contaminated": isnotnull("leaked_items"), **counts})


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contaminated_digests = (
        find_leaks(docs, benchmark, config).select("digest").distinct()
    )
    return join_by_digest(docs, materialize(contaminated_digests, "leaks"), "left_anti")


def _extract_words() -> Column:
    return regexp_extract_all(sanitized_text(), lit(_WORD_PATTERN), 0)


def _build_template(mask_names: Column) -> Column:
    """Hash each element of ``words``, substituting its placeholder where one applies."""

    def hash_normalized_word(word: Column) -> Column:
        lower = F.lower(word)
        return xxhash64(
            when(word < ":", NUMBER)
            .when(
                mask_names & (word != lower) & word.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME
            )
            .when(lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .otherwise(lower)
        )

    return transform("words", hash_normalized_word)


def _mask_number_phrases() -> Column:
    """The ``template``, where the small words of "a hundred and twenty-one" are numbers too."""

    def mask_symbol(symbol: Column, index: Column) -> Column:
        prev_word = get("plain", index - 1)
        next_word = get("plain", index + 1)
        is_prefix = _matches_any_word(symbol, ["a", "one"]) & _matches_any_word(
            next_word, SCALE_WORDS
        )
        is_connector = _matches_any_word(prev_word, SCALE_WORDS) & _matches_any_word(
            next_word, ["one", *NUMBER_WORDS]
        )
        is_suffix = _matches_any_word(symbol, ["one"]) & _matches_any_word(
            prev_word, NUMBER_WORDS
        )
        is_number = _matches_any_word(symbol, ["a", "one", "and"]) & (
            is_prefix | is_connector | is_suffix
        )
        return when(is_number, xxhash64(lit(NUMBER))).otherwise(symbol)

    return transform("template", mask_symbol)


def _matches_any_word(symbol: Column, words: list[str]) -> Column:
    return symbol.isin(*(xxhash64(lit(word)) for word in words))


def _build_template_variants(texts: DataFrame, mask_names: Column) -> DataFrame:
    """Return one row per text variant, with slot ``symbols``, ``values`` and word ``bounds``."""

    def build_variant(variant_id: int, *arrays: Column) -> Column:
        fields = (
            array.alias(name)
            for array, name in zip(arrays, ("symbols", "values", "bounds"))
        )
        return struct(lit(variant_id).alias("reading"), *fields)

    def is_run_start(index: Column) -> Column:
        symbol = get("joined", index)
        continues_run = (symbol == get("joined", index - 1)) & _matches_any_word(
            symbol, [NUMBER, NAME]
        )
        return ~continues_run.eqNullSafe(True)

    plain = col("plain")
    template = col("template")
    hashes = transform("words", lambda word: xxhash64(F.lower(word)))
    texts = texts.withColumns(
        {"plain": hashes, "template": _build_template(mask_names)}
    )
    word_bounds = sequence(lit(0), size(plain))
    variants = [
        build_variant(PLAIN, plain, plain, word_bounds),
        build_variant(BY_WORD, template, plain, word_bounds),
    ]

    texts = texts.withColumn("joined", _mask_number_phrases())
    texts = texts.withColumn("runs", F.filter(word_bounds, is_run_start))
    runs = col("runs")
    starts = F.slice(runs, 1, size(runs) - 1)
    symbols = transform(starts, lambda start: col("joined")[start])
    values = transform(
        starts,
        lambda start, i: xxhash64(F.slice(plain, start + 1, runs[i + 1] - start)),
    )
    variants.append(build_variant(BY_RUN, symbols, values, runs))
    return texts.select("*", inline(F.array(*variants)))


def _build_windows(variants: DataFrame) -> DataFrame:
    """Return one row per window ``position``, with its join ``key``, ``values`` and ``bounds``."""
    slice_start = col("position") + 1
    width = col("width")
    last_position = size("symbols") - width
    positions = when(last_position >= 0, sequence(lit(0), last_position))
    return variants.withColumn("position", explode(positions)).withColumns(
        {
            "key": xxhash64("reading", F.slice("symbols", slice_start, width)),
            "values": F.slice("values", slice_start, width),
            "bounds": F.slice("bounds", slice_start, width + 1),
        }
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build item windows with and without name masking, so single-case copies also match."""
    items = benchmark.groupBy(_extract_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.withColumn("with_names", explode(lit([True, False])))
    placeholders = F.array(*(xxhash64(lit(name)) for name in PLACEHOLDERS))
    kinds = transform(
        "symbols",
        lambda symbol: nullif(array_position(placeholders, symbol), lit(0)).cast(
            "tinyint"
        ),
    )
    variant = col("reading")
    has_enough_literals = _count_literals(col("kinds")) >= config.min_literals
    variants = (
        _build_template_variants(items, col("with_names"))
        .withColumns(
            {"kinds": kinds, "width": least(size("symbols"), lit(config.window))}
        )
        .filter((col("width") > 0) & ((variant == PLAIN) | has_enough_literals))
    )
    return (
        _build_windows(variants)
        .select(
            *("key", "item_id", "reading", "width"),
            xxhash64("words").alias("item"),
            size("words").alias("item_words"),
            col("position").alias("item_position"),
            col("values").alias("item_values"),
            col("bounds").alias("item_bounds"),
            F.slice("kinds", col("position") + 1, "width").alias("kinds"),
        )
        # At word level, a list of numbers or names would match every other list at every offset.
        .filter((variant != BY_WORD) | has_enough_literals)
        .distinct()
    )


def _count_literals(kinds: Column) -> Column:
    return size(F.filter(kinds, isnull))


def _union_arrays(arrays: Column) -> Column:
    """Aggregate arrays into a single array of their distinct elements."""
    return array_distinct(flatten(collect_set(arrays)))


def _align_slots() -> Column:
    """Return each slot of a matched window with its item ``start``, item value and text value."""

    def build_slot(kind: Column, i: Column) -> Column:
        text_bounds = col("bounds")
        item_bounds = col("item_bounds")
        return struct(
            kind.alias("kind"),
            item_bounds[i].alias("start"),
            col("item_values")[i].alias("item_value"),
            col("values")[i].alias("value"),
            (
                greatest(
                    text_bounds[i + 1] - text_bounds[i],
                    item_bounds[i + 1] - item_bounds[i],
                )
                > 1
            ).alias("is_run"),
        )

    return transform("kinds", build_slot)


def _extract_substitutions() -> Column:
    """Return the placeholder ``slots``, excluding multi-word runs at the ``edges`` of the match.

    Such a run may include words from the surrounding text, so its value is unreliable.
    """

    def is_reliable_placeholder(slot: Column) -> Column:
        is_boundary_run = slot["is_run"] & array_contains("edges", slot["start"])
        return slot["kind"].isNotNull() & ~is_boundary_run

    return F.filter("slots", is_reliable_placeholder)


def _is_consistent(substitutions: Column) -> Column:
    """Check that each item value has exactly one replacement and that no two names share one."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        projected = transform(
            slots, lambda slot: struct(*(slot[name] for name in fields))
        )
        return size(array_distinct(projected))

    def is_determined_by(slots: Column, field: str) -> Column:
        return count_distinct(slots, "kind", field) == count_distinct(
            slots, "kind", "item_value", "value"
        )

    name_slots = F.filter(
        substitutions, lambda slot: slot["kind"] == PLACEHOLDERS.index(NAME) + 1
    )
    return is_determined_by(substitutions, "item_value") & is_determined_by(
        name_slots, "value"
    )


def _places(leaks: DataFrame) -> DataFrame:
    """Merge overlapping matches of an item, since several variants can match the same copy."""
    span_window = Window.partitionBy("digest", "item").orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        span_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        leaks.withColumn("is_apart", col("first_word") > prev_max_end)
        .withColumn("place", count_if("is_apart").over(span_window))
        .groupBy("digest", "item_id", "item", "place")
        .agg(
            F.min("first_word").alias("first_word"),
            *(
                F.max(name).alias(name)
                for name in ("last_word", "matched_words", "verbatim_words")
            ),
        )
        .drop("item", "place")
    )
