"""Reconstruct conversations in reply order from quoted text, using only Spark SQL.

A quote is a run of lines starting with ``>`` outside code, and a line's level is its number of
``>`` markers. Sentences and lines are normalized and hashed at each level, so a quote still matches
if it is partial, rewrapped, or differs in case and punctuation. Quoted passages are joined to the
earlier messages of the same conversation that contain them unquoted, and ``quote_sources`` selects
the best match. A message's parent is the source of its outermost quote. If none of its quotes
match, the parent may be inferred from a later message's nested quote, and otherwise defaults to the
previous message. A quote is removed if at least half of it matches; otherwise it is retained as the
only copy of its text.

Input rows are (conv_id, turn, role, text), and other columns are ignored. Rows are deduplicated.
Null ids form one conversation, null turns sort first, ties on turn are broken by a hash of role and
text, and null text is treated as empty. Texts are never truncated. Empty input gives empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.llm.quote_sources import find_sources
from ledgersieve.llm.reply_order import assign_reading_order
from ledgersieve.llm.sieve import split_by_membership
from ledgersieve.sizing import stage_for_join
from ledgersieve.storage import materialize

# ChatML format string for one message, taking its role and text.
CHAT_ML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MESSAGE_KEY = (
    "struct(conv_id, turn, xxhash64(role, role IS NULL, text, text IS NULL) AS digest)"
)

_FENCED_CODE = r"[ \t]*+(`{3,}+|~{3,}+)[^`\n]*+\n(?:(?![ \t]*+\2).*+\n)*+(?:.*+\n)?+"
# Excludes comparisons, indented interpreter prompts and indented code blocks.
_QUOTED_LINE = r"(?: {1,3}+(?!>>>))?+>(?!=).*+\n"
# A line such as "On Monday, Kim wrote:" belongs to the quote that follows it.
_ATTRIBUTION = r".* wrote:[ \t]*+\n(?:[ \t]*+\n)?+"
# A block is fenced code (group 1) or a quote (group 3).
_BLOCK = literal(
    rf"(?dm)^(?:({_FENCED_CODE})|((?:{_ATTRIBUTION})?(?:{_QUOTED_LINE})++))"
)

_LINES = r"""transform(
    filter(split(quote, '\\n'), line -> NOT endswith(rtrim(line), ' wrote:')),
    line -> struct(
        length(translate(regexp_extract(line, '^[ \\t>]*', 0), ' \t', '')) AS level, line AS line))
"""
_TEXT_OF_LEVEL = (
    r"array_join(transform(lines, l -> IF(l.level = level, l.line, '')), '\n')"
)
_SENTENCES = r"split(part, '(?<=[.!?])\\s+|\\n[ \\t>]*\\n')"
_NORMALIZE_TEXT = r"regexp_replace(lower({}), '[^\\p{{L}}\\p{{N}}]+', '')".format

# Maximum number of consecutive sentences in an excerpt used for exact quote matching.
_EXCERPT_SENTENCES = 4

_WITHOUT_MATCHED_QUOTES = rf"""btrim(IF(
    unfound IS NULL,
    regexp_replace(body, {_BLOCK}, '$1'),
    array_join(transform(
        arrays_zip(
            split(body, {_BLOCK}),
            regexp_extract_all(body, {_BLOCK}, 1),
            regexp_extract_all(body, {_BLOCK}, 3)),
        (next, i) -> concat_ws('', next.`0`, next.`1`, IF(array_contains(unfound, i), next.`2`, ''))
    ), '')
), ' \t\n')"""

# Matches the start of a ChatML-style control token, which could be used to inject a fake turn.
_CONTROL_TOKEN = r"<(?=\|\w+\|>)"


def link_replies(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, strip matched quotes and resolve each message's thread position.

    Returns conv_id, turn, role, text, message_no (zero-based, in turn order), reply_to (the
    parent's message_no; null for the first message), linked (whether the parent was inferred from
    a quote) and position (zero-based, in reply order).
    """
    body = r"concat(regexp_replace(coalesce(text, ''), '\\r\\n?', '\n'), '\n')"
    parsed = messages.select(*named(key=_MESSAGE_KEY, body=body), "role")
    quotes = materialize(_extract_quoted_passages(parsed))
    unquoted = parsed.select(
        "key", *named(part=rf"regexp_replace(body, {_BLOCK}, '$1\n')")
    )
    written, _ = split_by_membership(
        _passages(unquoted), F.col("passage"), quotes.select("passage")
    )
    sources, matched = find_sources(quotes, written, _extract_excerpts(unquoted))

    unmatched = quotes.select("key", "block").subtract(matched)
    retained = stage_for_join(
        unmatched.groupBy("key").agg(*named(unfound="collect_list(block)"))
    )
    cleaned = extend(parsed.join(retained, "key", "left"), text=_WITHOUT_MATCHED_QUOTES)
    texts = cleaned.select("key", "role", "text").dropDuplicates(["key"])
    ordered = assign_reading_order(materialize(_resolve_parents(parsed, sources)))
    return texts.join(ordered, "key").select(
        "key.conv_id",
        "key.turn",
        "role",
        "text",
        "message_no",
        "reply_to",
        "linked",
        "position",
    )


def format_conversations(
    messages: DataFrame, template: str = CHAT_ML_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render conversations in reply order, without quotes, as (conv_id, part, messages, text).

    ``messages`` lists turn, role, message_no, reply_to and linked. ``text`` is each message's role
    (``unknown`` for null) and text formatted with ``template``. Conversations longer than
    ``part_messages`` are split across rows to bound row and task size. Literal control tokens are
    escaped with a backslash, as in ``<\\|im_end|>``, so that a text cannot inject a fake turn.
    """
    fields = F.coalesce("role", F.lit("unknown")), F.col("text")
    escaped = (F.regexp_replace(field, _CONTROL_TOKEN, r"<\\") for field in fields)
    rendered = F.format_string(template, *escaped)
    metadata = F.struct("turn", "role", "message_no", "reply_to", "linked")
    entry = F.struct("position", metadata.alias("about"), rendered.alias("text"))
    return (
        link_replies(messages)
        .groupBy("conv_id", F.expr(f"position DIV {part_messages}").alias("part"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            "conv_id",
            "part",
            "entries.about AS messages",
            "array_join(entries.text, '') AS text",
        )
    )


def _extract_quoted_passages(parsed: DataFrame) -> DataFrame:
    """Extract the quoted passages of each block and level.

    ``size`` and ``wording`` are the length and hash of that level's normalized text.
    """
    blocks = parsed.where("contains(body, '>')").selectExpr(
        "key", f"posexplode(regexp_extract_all(body, {_BLOCK}, 3)) AS (block, quote)"
    )
    lines = extend(blocks.where("quote != ''"), lines=_LINES)
    levels = extend(
        lines, level="explode_outer(array_remove(array_distinct(lines.level), 0))"
    )
    parts = extend(extend(levels, part=_TEXT_OF_LEVEL), whole=_NORMALIZE_TEXT("part"))
    hashed = extend(parts, size="length(whole)", wording="xxhash64(whole)")
    return _passages(hashed, "block", "level", "size", "wording")


def _passages(parts: DataFrame, *extra_cols: str) -> DataFrame:
    """Split each ``part`` into distinct passages. ``weight`` counts letters and digits, if any."""
    segments = rf"array_union({_SENTENCES}, split(part, '\\n'))"
    exploded = extend(
        parts, letters=f"explode_outer(array_distinct({_normalized(segments)}))"
    )
    passage = "struct(key.conv_id, xxhash64(letters) AS digest)"
    return exploded.select(
        "key", *extra_cols, *named(passage=passage, weight="length(letters)")
    )


def _extract_excerpts(parts: DataFrame) -> DataFrame:
    """Hash each message's full text, lines and short sentence n-grams into ``wording`` rows."""
    ngrams = f"""flatten(transform(sentences, (sentence, i) -> transform(
        sequence(1, least({_EXCERPT_SENTENCES}, size(sentences) - i)),
        n -> array_join(slice(sentences, i + 1, n), ''))))"""
    lines = _normalized(r"split(part, '\\n')")
    excerpts = f"explode(concat({ngrams}, {lines}, array(array_join(sentences, ''))))"
    exploded = extend(
        extend(parts, sentences=_normalized(_SENTENCES)), letters=excerpts
    )
    return exploded.select("key", *named(wording="xxhash64(letters)"))


def _normalized(segments: str) -> str:
    return (
        f"array_remove(transform({segments}, piece -> {_NORMALIZE_TEXT('piece')}), '')"
    )


def _resolve_parents(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each distinct ``key`` with its parent as ``source``, if a quote identifies one."""
    outermost_first = named(
        chain="sort_array(collect_list(struct(level, source))).source"
    )
    chains = sources.groupBy("key").agg(*outermost_first)
    # The message replies to the first source in its chain, which replies to the second, and so on.
    candidate_edges = chains.selectExpr(
        """inline(transform(chain, (source, i) -> named_struct(
            'key', IF(i = 0, key, get(chain, i - 1)), 'hearsay', i, 'source', source)))"""
    )
    return (
        candidate_edges.where("source < key")
        .select("key", F.struct("hearsay", "source").alias("claim"))
        .unionByName(parsed.select("key"), allowMissingColumns=True)
        .groupBy("key")
        .agg(F.min("claim")["source"].alias("source"))
    )
