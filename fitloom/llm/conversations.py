"""Reconstruct chat conversations from quoted replies, as in email and forums, using only DataFrame operations.

1. A line's quote level is its number of leading ``>`` markers. Consecutive lines at the same level form a paragraph.
2. Paragraphs and individual lines are normalized and hashed, so a quote still matches after it has been rewrapped or
   trimmed to a subset of its lines.
3. A quoted passage matches every earlier message in the same channel that contains it unquoted (its *sources*).
4. A message's parent is the message it quotes most at the shallowest level. Deeper levels are older history.
5. The first reply continues its parent's conversation. Later replies branch into separate conversations, so every
   message appears exactly once. Each branch records its branch point in the parent conversation, and
   ``build_full_paths`` prepends its ancestor messages.

Channels can be heavily skewed, so no step collects a whole channel. Message positions are computed by pointer doubling.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.partitioning import salted_join
from fitloom.llm.text import WHITESPACE
from fitloom.storage import ensure_checkpoint_dir, new_run_dir

QUOTED_LINE_PATTERN = r"(?md)^[^\S\n]*+>.*+\n?"
# Matches consecutive non-empty lines with the same quote prefix. Assumes spaces have already been removed.
PARAGRAPH_PATTERN = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"
# Matches the attribution line that email clients insert before a quote, such as "On Monday, Kim wrote:".
ATTRIBUTION_PATTERN = r"(?md)^[ \t>]*+On .{1,200} wrote:[ \t\r]*+$(?=\s*+>)"
# Fields of the message key, a struct that sorts in posting order and compares equal even when its fields are null.
MESSAGE_FIELDS = ["conv_id", "lacks_turn", "turn", "digest"]
# Messages with up to this many contested passages are matched by enumerating their subsets (at most 63).
MAX_SUBSET_PASSAGES = 6


def link_replies(messages: DataFrame, chain_unquoted: bool = True) -> DataFrame:
    """Return each distinct ``message`` with its ``role``, its ``text`` with quotes removed, and its ``parent``.

    ``conv_id`` identifies a channel and ``turn`` gives the posting order within it. Among earlier messages quoted at
    the same level, the parent is the one with the most quoted characters, with ties going to the latest, and
    ``linked_by`` is ``quote``. With ``chain_unquoted``, a message with no matching quote is linked to the previous
    turn, if it exists, and ``linked_by`` is ``order``.

    Identical rows are deduplicated. Distinct messages with the same turn are ordered by hash, and null turns sort last.
    Null channels are treated as a single channel. Null or fully quoted text becomes empty, and long text is not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    spark = messages.sparkSession
    run_dir = new_run_dir(spark, "link_replies")
    unquoted_text = F.regexp_replace(
        F.regexp_replace("text", QUOTED_LINE_PATTERN, ""), r"\n{3,}", "\n\n"
    )
    # Parse each text once, before any shuffle. Downstream stages shuffle only the hashes of its quotes.
    (
        messages.select(
            "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumns(
            {"lacks_turn": F.col("turn").isNull(), "digest": F.xxhash64("role", "text")}
        )
        .withColumn("text", F.regexp_replace("text", ATTRIBUTION_PATTERN, ""))
        .select(
            F.struct(*MESSAGE_FIELDS).alias("message"),
            "role",
            F.btrim(unquoted_text, F.lit(WHITESPACE)).alias("text"),
            _hash_passages(F.col("text"), F.col("conv_id")).alias("passages"),
        )
        .write.parquet(run_dir)
    )
    messages = spark.read.parquet(run_dir)

    passages = messages.select("message", F.explode("passages").alias("found")).select(
        "message", "found.*"
    )
    quote_links = _find_most_quoted_messages(passages)

    def build_turn_key(turn: Column) -> Column:
        return F.struct(F.col("message.conv_id"), turn.alias("turn")).alias("place")

    predecessors = (
        messages.filter(F.col("message.turn").isNotNull() & F.lit(chain_unquoted))
        .groupBy(build_turn_key(F.col("message.turn")))
        .agg(F.max("message").alias("previous"))
    )
    linked_by = F.when(F.col("quoted").isNotNull(), "quote").when(
        F.col("previous").isNotNull(), "order"
    )
    links = (
        messages.select(
            "message", build_turn_key(F.try_subtract("message.turn", F.lit(1)))
        )
        .distinct()
        .join(predecessors, "place", "left")
        .join(quote_links, "message", "left")
        .select(
            "message",
            F.coalesce("quoted", "previous").alias("parent"),
            linked_by.alias("linked_by"),
        )
    )
    return messages.drop("passages").dropDuplicates(["message"]).join(links, "message")


def _hash_passages(text: Column, channel: Column) -> Column:
    """Return the quote ``level``, ``n_chars`` and ``passage`` hash of each line and each multiline paragraph.

    The hash ignores case and whitespace, and includes the channel.
    """

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.length(F.regexp_extract(paragraph, "^>*", 0))
        return F.struct(
            level.alias("level"),
            F.split(F.ltrim(paragraph, F.lit(">")), "\n>*").alias("lines"),
        )

    def hash_paragraph(paragraph: Column) -> Column:
        lines = paragraph["lines"]
        passages = F.when(
            F.size(lines) > 1, F.array_append(lines, F.array_join(lines, ""))
        ).otherwise(lines)
        return F.transform(
            passages,
            lambda passage: F.struct(
                paragraph["level"].alias("level"),
                F.length(passage).alias("n_chars"),
                F.xxhash64(channel, passage).alias("passage"),
            ),
        )

    # Most whitespace is plain spaces, which can be removed without a regex.
    normalized = F.lower(
        F.regexp_replace(F.replace(text, F.lit(" ")), r"[\t\x0B\f\r]", "")
    )
    return F.flatten(
        F.transform(
            F.transform(
                F.regexp_extract_all(normalized, F.lit(PARAGRAPH_PATTERN), 0),
                parse_paragraph,
            ),
            hash_paragraph,
        )
    )


def _match_quoted_passages(passages: DataFrame) -> DataFrame:
    """Return quoted passages found in earlier messages, with the ``latest`` source and source count (``n_holders``).

    To limit skew, frequent passages are split into buckets of consecutive messages. Only the per-bucket aggregates are
    shuffled to a single task.
    """
    spark = passages.sparkSession
    run_dir = new_run_dir(spark, "known_quotes")
    # Range boundaries are resampled on every evaluation, so materialize the buckets to keep them stable.
    passages.repartitionByRange("passage", "message").withColumn(
        "bucket", F.spark_partition_id()
    ).write.parquet(run_dir)
    passages = spark.read.parquet(run_dir).withColumn(
        "holder", F.when(F.col("level") == 0, F.col("message"))
    )

    preceding_buckets = (
        Window.partitionBy("passage")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bucket_stats = (
        passages.groupBy("passage", "bucket")
        .agg(F.max("holder").alias("last"), F.count("holder").alias("n_held"))
        .withColumns(
            {
                "last": F.max("last").over(preceding_buckets),
                "n_held": F.sum("n_held").over(preceding_buckets),
            }
        )
        .filter(F.col("n_held") > 0)
    )
    # Sort a message's quotes before its unquoted text to prevent self-matches.
    bucket_window = Window.partitionBy("passage", "bucket").orderBy(
        "message", F.desc("level")
    )
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        passages.join(prior_bucket_stats, ["passage", "bucket"], "left")
        .withColumns(
            {
                "latest": F.coalesce(F.max("holder").over(preceding_rows), "last"),
                "n_holders": F.count("holder").over(preceding_rows)
                + F.zeroifnull("n_held"),
            }
        )
        .filter((F.col("level") > 0) & (F.col("n_holders") > 0))
        .filter(F.col("latest.conv_id").eqNullSafe(F.col("message.conv_id")))
        .select("message", "level", "passage", "n_chars", "latest", "n_holders")
    )


def _find_most_quoted_messages(passages: DataFrame) -> DataFrame:
    """For each quoting ``message``, return the earlier message it quotes most at the shallowest level as ``quoted``.

    Joining every quote of a signature to every source would be quadratic. Instead, score an initial candidate: the
    latest source of the rarest passage. A message is *contested* only if another source could outrank that candidate.
    """
    spark = passages.sparkSession
    run_dir = new_run_dir(spark, "most_quoted")
    sources = (
        passages.filter(F.col("level") == 0)
        .select("passage", F.col("message").alias("original"))
        .distinct()
    )

    # A passage's ``reach`` is an upper bound on the score of any source that contains none of the rarer passages.
    message_window = Window.partitionBy("message")
    rarity = F.struct((-F.col("n_holders")).alias("rarity"), "n_chars", "passage")
    cumulative_window = message_window.orderBy(rarity).rowsBetween(
        Window.unboundedPreceding, 0
    )
    (
        _match_quoted_passages(passages)
        .withColumn("shallowest", F.min("level").over(message_window))
        .filter(F.col("level") == F.col("shallowest"))
        .groupBy("message", "passage", "latest", "n_holders")
        .agg(F.sum("n_chars").alias("n_chars"))
        .withColumns(
            {
                "guess": F.max_by("latest", rarity).over(message_window),
                "reach": F.sum("n_chars").over(cumulative_window),
            }
        )
        .write.parquet(run_dir)
    )
    quotes = spark.read.parquet(run_dir)

    initial_scores = (
        salted_join(
            quotes.withColumnRenamed("guess", "original"),
            sources,
            ["passage", "original"],
            "message",
        )
        .groupBy("message", "original")
        .agg(F.sum("n_chars").alias("score"))
        .checkpoint()
    )
    can_outrank = (F.col("reach") > F.col("score")) | (
        (F.col("reach") == F.col("score")) & (F.col("latest") > F.col("original"))
    )
    contested_quotes = (
        quotes.join(initial_scores, "message")
        .select("message", "passage", "n_chars", can_outrank.alias("could_win"))
        .withColumn("is_contested", F.bool_or("could_win").over(message_window))
        .filter(F.col("is_contested"))
        .checkpoint()
    )
    if contested_quotes.isEmpty():
        return initial_scores.select("message", F.col("original").alias("quoted"))

    return (
        _score_candidate_sources(contested_quotes.drop("is_contested"), sources)
        .unionByName(initial_scores)
        .groupBy("message")
        .agg(F.max_by("original", F.struct("score", "original")).alias("quoted"))
    )


def _score_candidate_sources(
    contested_quotes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Score candidate sources for each contested ``message``, including its best ``original`` with a complete score.

    When both sides have few contested passages, as in a channel of stock phrases, no pairwise join is needed. The best
    source is the latest one containing some subset of the quotes, so each subset is looked up as a single passage. When
    either side has too many subsets, sources with the same contested passages are grouped by ``kind``, e.g. all posts
    sharing a long signature. Quotes are scored against these groups, and the latest source in each top-scoring group is
    looked up the same way.
    """
    is_small = F.col("few")
    message_window = Window.partitionBy("message")
    source_window = Window.partitionBy("original")
    within_subset_limit = F.count("*").over(source_window) <= MAX_SUBSET_PASSAGES
    candidates = salted_join(
        sources, contested_quotes.select("passage").distinct(), ["passage"], "original"
    )
    candidates = candidates.withColumns(
        {"few": within_subset_limit, "kind": F.bit_xor("passage").over(source_window)}
    ).checkpoint()
    contested_quotes = contested_quotes.withColumn(
        "few", F.count("*").over(message_window) <= MAX_SUBSET_PASSAGES
    )

    source_passages = candidates.select(
        F.col("original").alias("message"),
        F.lit(0).alias("level"),
        "passage",
        "kind",
        "few",
    )
    quoted_passages = contested_quotes.filter(is_small).select(
        "message", F.lit(1).alias("level"), "passage", "n_chars"
    )
    subset = F.filter("passages", lambda _, index: F.bit_get("choice", index) == 1)
    n_chars = F.aggregate(
        "subset.n_chars", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    subsets = (
        quoted_passages.unionByName(
            source_passages.filter(is_small), allowMissingColumns=True
        )
        .groupBy("message", "level")
        .agg(
            F.sort_array(F.collect_list(F.struct("passage", "n_chars"))).alias(
                "passages"
            )
        )
        .withColumn(
            "choice",
            F.explode(
                F.sequence(F.lit(1), F.pow(2, F.size("passages")).cast("int") - 1)
            ),
        )
        .withColumn("subset", subset)
        .select(
            "message",
            "level",
            n_chars.alias("n_chars"),
            F.xxhash64("subset.passage").alias("passage"),
        )
    )
    source_groups = (
        _find_best_source_groups(contested_quotes, candidates)
        .withColumn("level", F.lit(1))
        .unionByName(
            source_passages.select("message", "level", "kind").distinct(),
            allowMissingColumns=True,
        )
        .withColumnRenamed("kind", "passage")
    )
    matches = _match_quoted_passages(subsets.unionByName(source_groups))
    return matches.select("message", "latest", "n_chars").toDF(
        "message", "original", "score"
    )


def _find_best_source_groups(
    contested_quotes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each ``message``, return every earlier source group (``kind``) tied for the highest quoted ``n_chars``."""
    source_groups = candidates.groupBy("kind", "passage", "few").agg(
        F.min("original").alias("earliest")
    )
    # Groups with many passages join to all quotes. Groups with few join only to quotes with many passages.
    expanded_groups = source_groups.withColumn(
        "few",
        F.explode(F.when(F.col("few"), F.lit([False])).otherwise(F.lit([False, True]))),
    )
    matches = salted_join(
        contested_quotes.filter(F.col("could_win")),
        expanded_groups,
        ["passage", "few"],
        "message",
    ).filter(
        F.col("earliest.conv_id").eqNullSafe(F.col("message.conv_id"))
        & (F.col("earliest") < F.col("message"))
    )
    remaining_quotes = (
        matches.select("message", "kind")
        .distinct()
        .join(contested_quotes.filter(~F.col("could_win")), "message")
    )
    return (
        matches.unionByName(
            salted_join(
                remaining_quotes,
                source_groups.drop("few"),
                ["passage", "kind"],
                "message",
            )
        )
        .groupBy("message", "kind")
        .agg(F.sum("n_chars").alias("n_chars"))
        .withColumn("most", F.max("n_chars").over(Window.partitionBy("message")))
        .filter(F.col("n_chars") == F.col("most"))
        .drop("most")
    )


def build_conversations(replies: DataFrame, max_messages: int = 256) -> DataFrame:
    """Group the output of ``link_replies`` into conversations in which each message replies to the previous one.

    Returns ``conv_id``, ``thread_id``, ``part`` and ``messages``, an array of ``turn``, ``role``, ``content``,
    ``reply_to`` and ``linked_by``. Conversations longer than ``max_messages`` are split into parts, and
    ``first_position`` is the zero-based offset of a part's first message. Part 0 of a branch replies to the message at
    ``parent_position`` in ``parent_thread_id``. Both are null in all other rows.

    Messages must be distinct, as returned by ``link_replies``. Null channels, turns and roles are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    spark = replies.sparkSession
    run_dir = new_run_dir(spark, "build_conversations")
    replies.select("message", "role", "text", "parent", "linked_by").write.parquet(
        run_dir
    )
    replies = spark.read.parquet(run_dir)

    # For each first reply, track a pointer to an ancestor in its chain and the distance to that ancestor.
    pointers = (
        replies.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("head"))
        .agg(F.min("message").alias("message"))
        .withColumn("position", F.lit(1).cast("long"))
        .checkpoint()
    )
    while True:
        next_hops = pointers.select(
            F.col("message").alias("head"),
            F.col("head").alias("next_head"),
            F.col("position").alias("distance"),
        )
        observation = Observation()
        pointers = (
            salted_join(pointers, next_hops, ["head"], "message", "left")
            .observe(observation, F.count("distance").alias("n_moved"))
            .select(
                "message",
                F.coalesce("next_head", "head").alias("head"),
                (F.col("position") + F.zeroifnull("distance")).alias("position"),
            )
            .checkpoint()
        )
        if not observation.get["n_moved"]:
            break

    entry = F.struct(
        "message.turn",
        "role",
        F.col("text").alias("content"),
        F.col("parent.turn").alias("reply_to"),
        "linked_by",
    )
    parent_positions = pointers.toDF("parent", "parent_head", "parent_position")
    branches = (
        replies.select("message", "parent")
        .dropna()
        .join(pointers, "message", "left_anti")
    )
    branch_points = salted_join(
        branches, parent_positions, ["parent"], "message", "left"
    ).select(
        F.col("message").alias("head"),
        F.xxhash64(F.coalesce("parent_head", "parent")).alias("parent_thread_id"),
        F.zeroifnull("parent_position").alias("parent_position"),
    )
    return (
        replies.join(pointers, "message", "left")
        .withColumns(
            {
                "head": F.coalesce("head", "message"),
                "position": F.zeroifnull("position"),
            }
        )
        .withColumn("entry", F.struct("position", entry.alias("entry")))
        # Union each branch point into the branch's first part as an extra row to avoid shuffling the text again.
        .unionByName(
            branch_points.withColumn("position", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("head", F.floor(F.col("position") / max_messages).alias("part"))
        .agg(
            F.sort_array(F.collect_list("entry"))["entry"].alias("messages"),
            F.max(F.struct("parent_thread_id", "parent_position")).alias("origin"),
        )
        .select(
            "head.conv_id",
            F.xxhash64("head").alias("thread_id"),
            "part",
            "messages",
            "origin.*",
        )
        .withColumn("first_position", F.col("part") * max_messages)
    )


def build_full_paths(conversations: DataFrame, max_messages: int = 256) -> DataFrame:
    """Prepend all ancestor messages, starting at the root, to each branch from ``build_conversations``.

    Returns ``conv_id``, ``thread_id``, ``part`` and ``messages``. Prepended messages are flagged with ``is_context`` so
    that each message can be used as a training target only once. Output size grows with the sum of the branch depths.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    conversations = conversations.checkpoint()
    # A thread inherits the first ``n_taken`` messages of each ancestor ``source``, which starts ``distance`` earlier.
    ancestors = frontier = conversations.filter(F.isnotnull("parent_thread_id")).select(
        "thread_id",
        F.col("parent_thread_id").alias("source"),
        *(
            (F.col("parent_position") + 1).alias(name)
            for name in ("n_taken", "distance")
        ),
        F.lit(1).alias("hops"),
    )
    max_hops = 1
    while not frontier.isEmpty():
        next_hops = ancestors.select(
            F.col("thread_id").alias("source"), F.struct("*").alias("next")
        )
        new_ancestors = salted_join(
            frontier, next_hops, ["source"], "thread_id"
        ).select(
            *("thread_id", "next.source", "next.n_taken"),
            *(
                (F.col(name) + F.col("next")[name]).alias(name)
                for name in ("distance", "hops")
            ),
        )
        ancestors = ancestors.union(new_ancestors).hint("rebalance").checkpoint()
        max_hops = 2 * max_hops
        frontier = ancestors.filter(F.col("hops") == max_hops)

    thread_messages = conversations.select(
        "*", F.posexplode("messages").alias("place", "entry")
    ).select(
        "conv_id",
        "thread_id",
        (F.col("first_position") + F.col("place")).alias("position"),
        "entry",
    )
    context_keys = ancestors.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("n_taken") - 1))
    )
    context = salted_join(
        context_keys,
        thread_messages.withColumnRenamed("thread_id", "source"),
        ["source", "position"],
        "thread_id",
    )
    context = context.withColumn(
        "position", F.col("position") - F.col("distance")
    ).select(*thread_messages.columns)
    depths = ancestors.groupBy("thread_id").agg(F.max("distance").alias("depth"))
    entry = F.struct(
        "position",
        F.col("entry").withField("is_context", F.col("position") < 0).alias("entry"),
    )
    part = F.floor((F.col("position") + F.zeroifnull("depth")) / max_messages).alias(
        "part"
    )
    return (
        salted_join(
            thread_messages.union(context), depths, ["thread_id"], "position", "left"
        )
        .groupBy("conv_id", "thread_id", part)
        .agg(F.sort_array(F.collect_list(entry))["entry"].alias("messages"))
    )


def threaded_conversations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chain_unquoted: bool = True,
    max_messages: int = 256,
    from_root: bool = False,
) -> DataFrame:
    """Reconstruct reply threads from quoted text and return the conversations with quotes removed.

    With ``from_root``, each branch is prefixed with its ancestor messages.
    """
    messages = spark.read.parquet(f"{data_dir}/conversations.parquet")
    conversations = build_conversations(
        link_replies(messages, chain_unquoted), max_messages
    )
    if from_root:
        conversations = build_full_paths(conversations, max_messages)
    if output_dir:
        conversations.write.parquet(f"{output_dir}/threaded_conversations")
    return conversations
