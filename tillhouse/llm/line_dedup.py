"""Line-level deduplication with an exact set-similarity join, using only built-in Spark functions.

The join prunes in three stages, none of which introduces false negatives:

1. Lines with identical word sets are deduplicated to their first occurrence, within each task before any shuffle.
2. The remaining lines are joined to lines of similar size on their rarest words (prefix filtering). A semi-join keeps
   a line as a candidate at the first partner that passes the length, positional and sketch filters, so a cluster of
   near-duplicates generates no pairs.
3. Candidates are verified on their full word sets: first against the earliest line for each of their candidate
   tokens, which resolves most, then against increasing numbers of the earliest lines that pass the filters, and finally
   against all. The search for a line stops at its first match, so here too a cluster generates few pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_sort_key,
    text_key,
    unique_column_name,
    with_struct_fields,
)
from tillhouse.llm.scratch import (
    Store,
    scratch_tables,
    session_setting,
    materialize_to_scratch,
)
from tillhouse.llm.set_join import (
    SKETCH,
    Jaccard,
    candidate_pairs,
    confirm,
    with_short_sketch,
)
from tillhouse.llm.text import has_word, let, split_lines, split_words
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    prepare_for_skew_join,
)
from tillhouse.operators.ordering import first_per_group, number_rows, top_n_per_group

OTHER_WHITESPACE = "\t\v\f\r"
RARITY_BITS = 18
LEVEL_BITS = 6
LEVELS_PER_DOUBLING = 2.5
INITIAL_CANDIDATES = 2
SEARCH_DEPTHS = (32, 512)
INDEX_ENTRY_COLUMNS = ["node", "token", "size", "reach", *SKETCH]
FAST_HASH_MAP_CAPACITY_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Hash columns have high cardinality, so Parquet would build a dictionary for each only to fall back to plain encoding.
HASH_TABLE_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def mark_repeated_lines(docs: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Add `removed_lines` (zero-based line indices) and `deduplicated_text` (the text without them) to each row.

    A line is removed if any earlier line in the corpus, removed or not, has a similar set of lowercased words:
    100 * intersection >= `threshold_percent` * union. Lines are ordered by document id, then by position within
    the document. Words are compared by their 64-bit hashes.

    Lines without words are always retained, and null text stays null. Null ids sort last. Rows with the same id
    and text count as one document and get identical results; rows that share only the id are ordered by text
    hash. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    kept_col = unique_column_name(docs, "kept")
    marked = join_document_results(
        docs,
        _find_retained_lines(docs, Jaccard(threshold_percent)).withColumnRenamed(
            "kept", kept_col
        ),
    )
    return with_struct_fields(marked, _build_dedup_result(F.col(kept_col))).drop(
        kept_col
    )


def drop_repeated_lines(docs: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Remove duplicate lines from `text` and drop documents that lose all their non-blank lines. Columns are unchanged."""
    kept_col = unique_column_name(docs, "kept")
    marked = join_document_results(
        docs,
        _find_retained_lines(docs, Jaccard(threshold_percent)).withColumnRenamed(
            "kept", kept_col
        ),
    )
    remaining = marked.filter(
        F.isnotnull(kept_col) | F.isnull("text") | ~has_word(F.col("text"))
    )
    return remaining.withColumn(
        "text", _build_dedup_result(F.col(kept_col))["deduplicated_text"]
    ).drop(kept_col)


def _build_dedup_result(kept: Column) -> Column:
    def build_result(lines: Column) -> Column:
        def remove_lines(removed_indices: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            retained_text = F.array_join(
                F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
            )
            text = F.when(F.size(removed_indices) > 0, retained_text).otherwise(
                F.col("text")
            )
            return F.struct(
                removed_indices.alias("removed_lines"), text.alias("deduplicated_text")
            )

        other_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            F.coalesce(kept["lines"], F.array()),
        )
        return let(
            F.filter(other_indices, lambda i: has_word(F.get(lines, i))), remove_lines
        )

    # Avoid re-splitting a text that retains all its lines by treating it as empty, which also has none to remove.
    return let(
        split_lines(F.when(kept["is_whole"], "").otherwise(F.col("text"))), build_result
    )


def _find_retained_lines(docs: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the indices of each document's non-blank `lines` with no earlier match, omitted when `is_whole` is true."""
    with scratch_tables(docs.sparkSession, HASH_TABLE_WRITE_OPTIONS) as store:
        lines = _distinct_lines(docs, jaccard, store)
        entries = store(_find_rare_word_candidates(lines, jaccard)).union(
            store(_suspects(lines, jaccard))
        )
        line_positions = lines.select(*DOCUMENT_KEY, "n_lines", "line", "node")
        candidate_lines = store(
            line_positions.drop("n_lines").join(
                entries.select("node").distinct(), "node", "left_semi"
            )
        )
        # Renumber the candidates so that earlier lines have lower node ids.
        candidates, n_candidates = number_rows(
            candidate_lines.withColumn("order", _line_sort_key()), ["order"], "number"
        )
        id_mapping = candidates.select("node", "number")
        word_sets = store(
            _load_candidate_word_sets(
                docs, candidates.withColumn("node", F.col("number")), n_candidates
            )
        )
        index = store(
            entries.join(id_mapping, "node")
            .withColumn("node", F.col("number"))
            .select(*INDEX_ENTRY_COLUMNS)
        )
        matched = id_mapping.join(
            _find_lines_with_earlier_match(index, word_sets, jaccard, store).toDF(
                "number"
            ),
            "number",
            "left_semi",
        )
        unmatched = line_positions.join(matched, "node", "left_anti").repartition(
            *DOCUMENT_KEY
        )
        lines_per_doc = unmatched.groupBy(*DOCUMENT_KEY, "n_lines").agg(
            F.collect_list("line").alias("lines")
        )
        is_whole = F.size("lines") == F.col("n_lines")
        kept = F.struct(
            is_whole.alias("is_whole"), F.when(~is_whole, F.col("lines")).alias("lines")
        )
        return materialize_to_scratch(
            lines_per_doc.select(*DOCUMENT_KEY, kept.alias("kept"))
        )


def _line_sort_key() -> Column:
    return F.struct(document_sort_key().alias("document"), "line")


def _word_hashes(line: Column) -> Column:
    return F.array_distinct(
        F.transform(split_words(F.lower(line)), lambda word: F.xxhash64(word))
    )


def _normalize_text() -> Column:
    """Lowercase the text and normalize whitespace to spaces and line feeds. The regex runs only on the few that need it."""
    has_other_whitespace = reduce(
        or_, [F.col("text").contains(char) for char in OTHER_WHITESPACE]
    )
    return F.lower(
        F.when(
            has_other_whitespace, F.regexp_replace("text", f"[{OTHER_WHITESPACE}]", " ")
        ).otherwise(F.col("text"))
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line with a `digest` of its word set and the upper 32 bits of each word hash in `hashes`.

    Words whose truncated hashes collide remain separate elements, so set sizes are exact and a collision can only let
    more pairs pass a filter. `n_lines` is the number of non-empty lines in the document.
    """
    keyed = docs.select(
        "doc_id", text_key(), split_lines(_normalize_text()).alias("lines")
    )
    with_line_count = keyed.withColumn("n_lines", F.size(F.array_remove("lines", "")))
    # With an inner explode, Spark would split each text a second time to check that it has any lines.
    lines = with_line_count.select(
        *DOCUMENT_KEY, "n_lines", F.posexplode_outer("lines").alias("line", "content")
    )
    hashes = F.transform(F.split("content", " "), lambda word: F.xxhash64(word))
    distinct_hashes = F.sort_array(
        F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    )
    word_sets = lines.filter(F.trim("content") != "").withColumn(
        "words", distinct_hashes
    )
    truncated_hashes = F.transform("words", lambda word: F.shiftright(word, 32)).cast(
        ArrayType(IntegerType(), False)
    )
    return word_sets.select(
        *DOCUMENT_KEY,
        "n_lines",
        "line",
        F.xxhash64("words").alias("digest"),
        truncated_hashes.alias("hashes"),
    )


def _slot(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 32 - RARITY_BITS)


def _compute_rarity_levels(hashed: DataFrame, store: Store) -> Column:
    """Return an array with one XOR mask per hash slot, which replaces a hash's leading bits with the slot's rarity level.

    The level is the log of the slot's word count across all lines relative to the mean, so it is negative below the mean.
    The array has a fixed size, so each line's words can be sorted without a shuffle. Words in the same slot share a level;
    this can make a prefix less selective, but any consistent global ordering produces the same matches.

    The array is returned as a scalar subquery because Spark would print a literal in every plan description and retain those.
    """

    def xor_mask(slot_count: Column) -> Column:
        level = F.floor(
            F.log2(slot_count["count"] / F.col("mean")) * LEVELS_PER_DOUBLING
        )
        bound = 2 ** (LEVEL_BITS - 1)
        clamped_level = F.least(F.greatest(level, F.lit(-bound)), F.lit(bound - 1))
        bits = clamped_level.cast("int").bitwiseXOR(
            F.shiftright(slot_count["slot"], RARITY_BITS - LEVEL_BITS)
        )
        return F.shiftleft(bits, 32 - LEVEL_BITS)

    spark = hashed.sparkSession
    # Every task shuffles a partial count for nearly every slot, so coalesce to one task per core.
    words = hashed.coalesce(spark.sparkContext.defaultParallelism).select(
        F.explode_outer("hashes").alias("word")
    )
    # Aggregate before the union, which would otherwise have to copy a row for every word.
    observed_counts = words.groupBy(_slot(F.col("word")).alias("slot")).count()
    all_slots = spark.range(2**RARITY_BITS).select(F.col("id").cast("int"), F.lit(1))
    counts = (
        observed_counts.union(all_slots)
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
    )
    slot_stats = counts.agg(
        F.collect_list(F.struct("slot", "count")).alias("slots"),
        F.avg("count").alias("mean"),
    )
    # By default, only a quarter of the slots fit in the fast hash map of Spark's two-level hash aggregation.
    with session_setting(spark, FAST_HASH_MAP_CAPACITY_CONF, str(RARITY_BITS)):
        return store(
            slot_stats.select(
                F.transform(F.sort_array("slots"), xor_mask).alias("levels")
            )
        ).scalar()


def _summarize_lines(hashed: DataFrame, levels: Column, jaccard: Jaccard) -> DataFrame:
    """Reduce each line to its word set's digest, size, sketch and prefix (its rarest words, as level-prefixed hashes)."""

    def rarity_sort_key(word_hash: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        return word_hash.bitwiseXOR(
            F.coalesce(F.get("levels", _slot(word_hash)), F.lit(0))
        )

    size = F.size("hashes")
    prefix = F.slice(
        F.sort_array(F.transform("hashes", rarity_sort_key)),
        1,
        jaccard.prefix_length(size),
    )
    # A lambda cannot reference a subquery. Spark inlines a column that is used only once, so it is not copied to each row.
    with_prefix = (
        hashed.withColumn("levels", levels)
        .withColumns({"size": size, "prefix": prefix})
        .drop("levels")
    )
    return with_short_sketch(with_prefix, "hashes").drop("hashes")


def _deduplicate_word_sets(lines: DataFrame) -> DataFrame:
    with_null_flag = lines.withColumn("no_id", F.isnull("doc_id"))
    first_occurrences = first_per_group(
        with_null_flag, ["digest", "size", SKETCH[0]], ["no_id", *DOCUMENT_KEY, "line"]
    )
    return first_occurrences.drop("no_id", "digest").withColumn(
        "node", F.monotonically_increasing_id()
    )


def _distinct_lines(docs: DataFrame, jaccard: Jaccard, store: Store) -> DataFrame:
    """Return the first line for each distinct word set. Hashes are temporarily persisted to disk to tokenize only once."""
    hashed = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        return store(
            _deduplicate_word_sets(
                _summarize_lines(hashed, _compute_rarity_levels(hashed, store), jaccard)
            )
        )
    finally:
        hashed.unpersist(blocking=True)


def _build_prefix_index(lines: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return one row per prefix word and size band, from the line's own band up to the largest it can match.

    The join key `token` hashes both, so two lines join in the band of the larger one. Few words span a second band.
    Columns keep their stored order; otherwise Spark would reorder only one side of a self-join and shuffle both.
    """

    def size_band(size: Column) -> Column:
        return F.shiftright(jaccard.length_band(size), 1)

    size = F.col("size")
    reach = F.col("reach")
    own_band = F.col("own_band")
    words = lines.withColumn("own_band", size_band(size)).select(
        "*", F.posexplode("prefix").alias("position", "word")
    )
    words = words.withColumn("reach", jaccard.reach(size, F.col("position")))
    entries = words.withColumn(
        "band",
        F.explode(
            F.sequence(
                own_band, F.when(reach > size, size_band(reach)).otherwise(own_band)
            )
        ),
    )
    # Non-negative keys need half as many radix sort passes.
    return entries.withColumn(
        "token", F.shiftrightunsigned(F.xxhash64("word", "band"), 32)
    )


def _filter_entries_with_candidates(
    entries: DataFrame, other_entries: DataFrame, jaccard: Jaccard
) -> DataFrame:
    join_condition = F.expr(
        "one.token = other.token AND one.node != other.node"
    ) & jaccard.may_match("one.", "other.")
    # If the join key were output unchanged, Spark would hold the sorts of all the unioned joins in a single task.
    output_columns = [
        (F.col(name) - 2**31).cast("int").alias(name) if name == "token" else name
        for name in INDEX_ENTRY_COLUMNS
    ]
    return (
        entries.alias("one")
        .join(other_entries.alias("other").hint("merge"), join_condition, "left_semi")
        .select(*output_columns)
    )


def _find_rare_word_candidates(lines: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return both index entries of every pair that passes the filters on a rare word (negative level).

    Rare words account for most entries, but few are late in a prefix. Splitting those out would cost more in
    sorting than it saves in comparisons, so a single self-join is used.
    """
    entries = _build_prefix_index(lines, jaccard).filter("word < 0")
    return _filter_entries_with_candidates(entries, entries, jaccard)


def _suspects(lines: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return both index entries of every pair that passes the filters on a common word. Entries may appear twice.

    A word late in a prefix can only match smaller sets, so two late entries never match. They are also the most
    frequent words, so splitting them out halves the comparisons. Each entry is shuffled only once.
    """
    entries = _build_prefix_index(lines, jaccard).filter("word >= 0")
    early = entries.filter("reach >= size")
    late = entries.filter("reach < size")
    return union_all(
        _filter_entries_with_candidates(*sides, jaccard)
        for sides in ((early, early), (early, late), (late, early))
    )


def _load_candidate_word_sets(
    docs: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    candidates_per_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("node", "line")).alias("wanted")
    )
    joined = join_document_results(
        docs.select("doc_id", "text"),
        broadcast_if_small(candidates_per_doc, n_candidates),
    )

    def with_word_hashes(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "tokens", _word_hashes(F.get(lines, candidate["line"]))
            ),
        )

    return (
        joined.filter(F.isnotnull("wanted"))
        .select(F.inline_outer(let(split_lines("text"), with_word_hashes)))
        .distinct()
    )


def _find_lines_with_earlier_match(
    index: DataFrame, word_sets: DataFrame, jaccard: Jaccard, store: Store
) -> DataFrame:
    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = store(candidates)
        required_sets = prefilter_by_keys(
            word_sets,
            pairs.select(F.explode(F.array("node", "other")).alias("node")),
            2 * pairs.count(),
        )
        return store(confirm(pairs, required_sets, jaccard).select("node"))

    earliest_per_token = index.groupBy("token").agg(
        F.min("node").alias("other"), F.count("*").alias("n_entries")
    )
    later_entries = store(
        index.join(prepare_for_skew_join(earliest_per_token), "token").filter(
            F.col("node") != F.col("other")
        )
    )
    initial_pairs = top_n_per_group(
        later_entries.groupBy("node", "other").count(),
        ["node"],
        ["-count", "other"],
        INITIAL_CANDIDATES,
        "rank",
    )
    all_matches = new_matches = store(
        confirm(initial_pairs, word_sets, jaccard).select("node")
    )

    probes = later_entries
    targets = index
    searched_depth = 0
    for depth in (*SEARCH_DEPTHS, None):
        probes = store(
            probes.filter(F.col("n_entries") > searched_depth).join(
                new_matches, "node", "left_anti"
            )
        )
        if probes.isEmpty():
            break
        targets = store(
            targets.join(
                prepare_for_skew_join(probes.select("token").distinct()),
                "token",
                "left_semi",
            )
        )
        top_targets = (
            top_n_per_group(targets, ["token"], ["node"], depth, "rank").drop("rank")
            if depth
            else targets
        )
        new_matches = verify_candidates(
            candidate_pairs(
                probes.select(*INDEX_ENTRY_COLUMNS),
                top_targets,
                jaccard,
                F.col("other") < F.col("node"),
            )
        )
        all_matches = all_matches.union(new_matches)
        searched_depth = depth
    return all_matches
