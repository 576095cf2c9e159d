"""Remove lines whose template recurs across documents, using only DataFrame functions.

Lines are parsed with a fixed-depth tree, as in Drain (He et al., 2017): tokens containing a digit
are masked as wildcards, and the token count and leading tokens determine the leaf. Within a leaf, a
line is assigned the template of a more frequent line that matches it in most positions, and the
differing positions also become wildcards. Lines are prioritised by frequency rather than arrival
order. Small leaves use pairwise comparison. Large leaves use an inverted token index, built from
joins and aggregations, so they are never collected into a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import let, text_key
from tickloom.operators.joins import broadcast_if_small, union_by_name
from tickloom.runtime.scratch import working_tables, written
from tickloom.settings import MAX_TASK_CELLS

WILDCARD = "<*>"

# Approximate size ratio between consecutive bands. A leaf is searched in bands of descending rank.
_BAND_GROWTH = 16

# Up to this many variants per leaf, pairwise comparison is cheaper than shuffling a row per token.
_MAX_PAIRED_VARIANTS = 128


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for line parsing and recurring template detection.

    Lines share a template if their first ``leading_tokens`` tokens match and the fraction of
    remaining tokens that match exceeds ``similarity``. A template is recurring if it appears in at
    least ``min_texts`` distinct texts. Lines of any length count; only blank lines are always kept.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_texts: int = 5


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from ``text`` and add ``n_lines_dropped`` to every row of ``docs``.

    With ``keep_first``, each template is kept in the text with the smallest ``doc_id`` containing
    it, so a widely copied article is not removed entirely. Lines are split on line feeds, and
    retained lines are not modified. Null and empty texts pass through, and a text whose lines are
    all removed becomes empty. Identical texts produce identical results. All other columns are
    preserved, except that an existing ``n_lines_dropped`` is overwritten.
    """
    with working_tables(docs.sparkSession) as save:
        recurring = _find_recurring_lines(docs, tree, save)
        if keep_first:
            recurring = recurring.where(F.col("text_key") != F.col("first_text"))
        to_drop = written(
            recurring.groupBy("text_key").agg(F.collect_set("position").alias("gone"))
        )

    def remove_lines(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(
            F.transform(positions, lambda position: F.get(lines, position)), "\n"
        )

    keyed = docs.select(text_key("text").alias("text_key"), F.struct("*").alias("row"))
    joined = keyed.join(to_drop, "text_key", "left")
    text = F.col("row.text")
    cleaned_text = F.when(F.isnull("gone"), text).otherwise(
        let(F.split(text, "\n"), remove_lines)
    )
    row = F.col("row").withField("text", cleaned_text)
    row = row.withField("n_lines_dropped", F.zeroifnull(F.array_size("gone")))
    return joined.select(row.alias("row")).select("row.*")


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_recurring_lines` removes, with its ``n_texts``."""
    with working_tables(docs.sparkSession) as save:
        examples = _find_recurring_lines(docs, tree, save).dropDuplicates(["variant"])
        line_refs = examples.select("text_key", "position", "template", "n_texts")
        tokens = _tokenize_lines(_join_line_text(line_refs, docs).distinct())
    field = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(WILDCARD)
    sorted_fields = F.sort_array(F.collect_list(F.struct("place", "field")))["field"]
    return (
        tokens.select(
            "template", "n_texts", F.posexplode("tokens").alias("place", "token")
        )
        .groupBy("template", "n_texts", "place")
        .agg(field.alias("field"))
        .groupBy("template", "n_texts")
        .agg(F.array_join(sorted_fields, " ").alias("fields"))
        .select(F.col("fields").alias("template"), "n_texts")
    )


def _lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return keyed.select("doc_id", "text_key", exploded_lines)


def _mask_line(line: Column) -> Column:
    """Normalise whitespace and replace tokens containing a digit with wildcards."""
    normalised = F.regexp_replace(line, r"\s++", " ")
    masked = F.regexp_replace(normalised, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)
    needs_masking = line.rlike(r"[0-9\t-\r]") | line.contains("  ")
    return F.trim(F.when(needs_masking, masked).otherwise(line))


def _join_line_text(line_refs: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace ``text_key, position`` with the matching ``line``, one row per copy of its text."""
    joined = (
        _lines(docs)
        .drop("doc_id")
        .join(broadcast_if_small(line_refs), ["text_key", "position"])
    )
    return joined.drop("text_key", "position")


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("tokens", F.split(_mask_line(F.col("line")), " ")).drop(
        "line"
    )


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``text_key, position, variant, template, n_texts, first_text`` per recurring line.

    A variant is a distinct sequence of masked tokens. Only line hashes are shuffled, except for
    variants in leaves with enough lines to contain a recurring template.
    """
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    masked = _lines(docs).withColumn("line", _mask_line(F.col("line")))
    parsed = masked.withColumn(
        "n_tokens", n_spaces + (F.col("line") != "").cast("int")
    ).select(
        "doc_id",
        "text_key",
        "position",
        "n_tokens",
        F.xxhash64(
            "n_tokens", F.substring_index("line", " ", tree.leading_tokens)
        ).alias("leaf"),
        F.xxhash64("line").alias("variant"),
    )
    lines = save(parsed).where(F.col("n_tokens") > 0)
    # Templates never span leaves, so leaves with fewer than min_texts lines can be pruned.
    eligible = (
        lines.groupBy("leaf")
        .count()
        .where(F.col("count") >= tree.min_texts)
        .select("leaf")
    )
    lines = save(lines.join(broadcast_if_small(save(eligible)), "leaf", "left_semi"))

    variants = save(
        lines.groupBy("leaf", "n_tokens", "variant").agg(
            F.count("*").alias("n_lines"),
            F.min(F.struct("text_key", "position")).alias("example"),
        )
    )
    n_variants = F.count("*")
    max_cells = MAX_TASK_CELLS.get(docs.sparkSession) // _MAX_PAIRED_VARIANTS
    is_small = (n_variants <= _MAX_PAIRED_VARIANTS) & (F.sum("n_tokens") <= max_cells)
    multi_variant_leaves = save(
        variants.groupBy("leaf")
        .agg(n_variants.alias("n_variants"), is_small.alias("is_small"))
        .where("n_variants > 1")
    )
    merge_candidates = variants.join(multi_variant_leaves, "leaf").select(
        "variant", "n_lines", "is_small", "example.*"
    )
    examples = save(_join_line_text(merge_candidates, docs))
    merges = _merge_pairwise(_rank_variants(examples.where("is_small"), tree), tree)
    if not multi_variant_leaves.where("NOT is_small").isEmpty():
        large_leaf_variants = _rank_variants(
            examples.where("NOT is_small").distinct(), tree
        )
        merges = merges.unionByName(
            _merge_by_index(save(large_leaf_variants), tree, save)
        )
    merges = _resolve_template_chains(merges, save)

    templated = lines.join(merges, "variant", "left").withColumn(
        "template", F.coalesce("template", "variant")
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "text_key")
    recurring = (
        templated.groupBy("template", "text_key")
        .agg(F.min("doc_id").alias("first_id"))
        .groupBy("template")
        .agg(
            F.count("*").alias("n_texts"),
            F.min(sort_key)["text_key"].alias("first_text"),
        )
        .where(F.col("n_texts") >= tree.min_texts)
    )
    return templated.join(save(recurring), "template")


def _rank_variants(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``variant, leaf, rank, cells``. Rank increases with frequency; hashes break ties."""
    log_frequency = F.floor(F.log2("n_lines"))
    rank = F.shiftleft(log_frequency, 57) + F.shiftrightunsigned("variant", 7)
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    suffix = F.slice("tokens", tree.leading_tokens + 1, F.size("tokens"))
    cells = F.transform(
        F.array(leaf),
        lambda key: F.transform(
            suffix, lambda token, position: F.xxhash64(key, position, token)
        ),
    )[0]
    return _tokenize_lines(variants).select(
        "variant", leaf.alias("leaf"), rank.alias("rank"), cells.alias("cells")
    )


def _merge_pairwise(ranked: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each ``variant`` to its most similar higher-ranked variant, returned as ``template``.

    Variants with no match above the similarity threshold are omitted, and ties go to the highest
    rank. Leaves must be small.
    """
    members = F.collect_set(F.struct("variant", "rank", "cells")).alias("members")
    candidates = F.inline("members").alias("template", "offer", "offered")
    overlap = F.size(F.array_intersect("cells", "offered"))
    return (
        ranked.groupBy("leaf")
        .agg(members)
        .select("members", F.inline("members"))
        .select("variant", "rank", "cells", candidates)
        .where("offer > rank")
        .where(overlap > F.floor(tree.similarity * F.size("cells")))
        .groupBy("variant")
        .agg(
            F.max(F.struct(overlap, "offer", "template"))["template"].alias("template")
        )
    )


def _merge_by_index(
    ranked: DataFrame, tree: TemplateTree, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the same result as :func:`_merge_pairwise` for leaves of any size.

    Each leaf is searched one band at a time, and a match raises the overlap required in later
    bands. Variants of a template therefore match its few top-ranked variants without being
    compared with each other.
    """
    bands = save(_assign_bands(ranked))
    probes = save(_seekers(ranked, tree, save).join(bands, "rank"))

    matches, pending = [], probes
    for band in range((probes.agg(F.max("band")).first()[0] or 0) + 1):
        candidates = ranked.join(bands.where(F.col("band") == band), "rank")
        matches.append(
            save(_find_best_matches(pending.where(F.col("band") >= band), candidates))
        )
        best_matches = (
            union_by_name(matches).groupBy("rank").agg(F.max("best").alias("best"))
        )
        pending = (
            probes.join(best_matches, "rank", "left")
            .withColumn("needed", F.greatest("needed", F.col("best.agreement") + 1))
            .where(F.col("needed") <= F.size("cells"))
            .drop("best")
        )
    return ranked.join(best_matches, "rank").select("variant", "best.template")


def _assign_bands(ranked: DataFrame) -> DataFrame:
    """Assign a ``band`` to each ``rank``. Within a leaf, a higher rank never gets a later band.

    Within a frequency bucket, the hash bits of the ranks are uniformly distributed, so they
    approximate a variant's position in its leaf without a full sort.
    """
    ranks = ranked.select("leaf", "rank", F.shiftright("rank", 57).alias("frequency"))
    frequency_window = Window.partitionBy("leaf").orderBy(F.desc("frequency"))
    buckets = ranks.groupBy("leaf", "frequency").count()
    buckets = buckets.withColumn("end", F.sum("count").over(frequency_window))
    approx_position = F.col("end") - F.col("count") * (
        F.col("rank") % (1 << 57) / float(1 << 57)
    )
    band = F.floor(F.log(float(_BAND_GROWTH), approx_position + 1))
    return ranks.join(buckets, ["leaf", "frequency"]).select("rank", band.alias("band"))


def _seekers(
    ranked: DataFrame, tree: TemplateTree, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``rank, cells, needed`` for variants that share enough cells with higher-ranked ones.

    A cell is a hash of (leaf, position, token), and its leader is the highest-ranked variant
    containing it. ``cells`` lists only those led by another variant, rarest first. ``needed`` is
    the minimum overlap: the best match must exceed the similarity threshold and share at least as
    many of these cells as are led by any single leader.
    """
    exploded = ranked.select(
        "rank", F.size("cells").alias("n"), F.explode("cells").alias("cell")
    )
    leaders = save(
        exploded.groupBy("cell")
        .agg(F.max("rank").alias("leader"), F.count("*").alias("n_variants"))
        .where("n_variants > 1")
    )
    sorted_cells = F.sort_array(F.flatten(F.collect_list("led")))["cell"]
    min_overlap = F.greatest(
        F.floor(tree.similarity * F.col("n")) + 1, F.max(F.size("led"))
    )
    return (
        exploded.join(leaders, "cell")
        .where("rank != leader")
        .repartition("rank")
        .groupBy("rank", "n", "leader")
        .agg(F.collect_list(F.struct("n_variants", "cell")).alias("led"))
        .groupBy("rank", "n")
        .agg(sorted_cells.alias("cells"), min_overlap.cast("int").alias("needed"))
        .where(F.col("needed") <= F.size("cells"))
        .drop("n")
    )


def _find_best_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``best`` higher-ranked candidate meeting the minimum overlap for each ``rank``.

    Uses prefix filtering: a qualifying candidate is missing at most ``size - needed`` of the
    probe's cells, so looking up the first ``size - needed + 1`` is guaranteed to find it.
    """
    prefix = F.slice("cells", 1, F.size("cells") - F.col("needed") + 1)
    candidates = candidates.select("variant", "rank", "cells").toDF(
        "template", "offer", "offered"
    )
    pairs = (
        probes.select("rank", F.explode(prefix).alias("cell"))
        .join(
            candidates.select("offer", F.explode("offered").alias("cell")).hint(
                "merge"
            ),
            "cell",
        )
        .where("offer > rank")
        .select("rank", "offer")
        .distinct()
    )
    overlap = F.size(F.array_intersect("cells", "offered"))
    return (
        pairs.join(probes, "rank")
        .join(candidates, "offer")
        .groupBy("rank", "needed")
        .agg(
            F.max(F.struct(overlap.alias("agreement"), "offer", "template")).alias(
                "best"
            )
        )
        .where("best.agreement >= needed")
        .drop("needed")
    )


def _resolve_template_chains(
    merges: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve each variant to its root template by pointer jumping, halving chains on each pass."""
    while True:
        merges = save(merges)
        parents = merges.toDF("template", "onward")
        if merges.join(parents, "template").isEmpty():
            return merges
        template = F.coalesce("onward", "template").alias("template")
        merges = merges.join(parents, "template", "left").select("variant", template)
