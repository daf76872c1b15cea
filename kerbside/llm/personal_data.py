"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Every match of a kind's fixed pattern that passes its check is personal data. Looser
patterns find further candidates, such as phone numbers without a country code. Four
labelers vote on all of them (format, gazetteer of prefixes, words before, edges) or
abstain. Expectation-maximisation over the tally of votes estimates how reliable each
labeler is for each kind. The resulting probabilities train a naive Bayes span
classifier, and the candidates it accepts are added.

All of it is built-in functions: texts are scanned once for the tally and once for
the result, and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

# \G and the look-behind let a match begin only where the leftmost one can, and possessive
# repeats never step back: the matches are those of the plain patterns, in linear time.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidates: masked e-mail addresses, IPv6 addresses, card numbers with other separators,
# and phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[{]at[)\]}]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[A-Za-z0-9-]{1,63}+){1,4}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.])[0-9]{4}(?:[./][0-9]{4}){3}(?![0-9.])",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[\x20.-]?[0-9]{3}[\x20.-][0-9]{2,5}(?![0-9.-])",
}
NEEDS = {"email": "@", "phone": "+"}  # texts without this character hold no match
GAZETTEER = {  # mail providers and common domains, private networks, card issuers, dialling codes
    "email": r"(?i)(?:gmail|yahoo|hotmail|outlook|mail[0-9]*)\.|\.(?:com|org|net|edu|de|fr|es|uk)$",
    "ip": r"^(?:10|127|172|192|[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|2[0-9a-fA-F]{3})[.:]",
    "card": r"^(?:3[0-9]|4[0-9]|5[1-5]|6[0-9]|2[2-7])",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[0-9]|6[0-9]|7|8[0-9]|9[0-9])|\(|0)",
}
CONTEXT = {  # words right before a span that speak for it
    "email": r"(?i)mail|contact|write|correo|courriel",
    "ip": r"(?i)\bip\b|host|server|address|from|adresse|client",
    "card": r"(?i)card|visa|master|credit|karte|tarjeta|carte",
    "phone": r"(?i)tel|phone|call|fax|mobile|contact|movil|anruf",
}
AGAINST = r"(?i)\b(?:version|v|isbn|issn|order|item|ref|page|no|nr|id|sha|build|section)[.:#]?\x20?$"
SPAN = "array<struct<kind:string,start:int,stop:int,found:string,before:string,after:string>>"
LABELERS = 4
PIECE = 4096
ROUNDS = 12


def _empty() -> Column:
    return F.array().cast(SPAN)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine) -> Column:
    """Running totals under ``combine``: each step doubles how many values before its own a total covers."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def step(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda own, i: F.coalesce(combine(F.get(totals, i - back), own), own))

    return F.aggregate(steps, values, step)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _highest(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their place in code points and the text beside them."""
    cut = F.struct(F.split(text, pattern, -1).alias("beside"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))

    def placed(own: Column) -> Column:
        widths = F.transform(own["found"], lambda found, i: F.length(F.get(own["beside"], i)) + F.length(found))

        def span(stop: Column, i: Column) -> Column:
            found = F.get(own["found"], i)
            return F.struct(F.lit(kind).alias("kind"), (stop - F.length(found)).alias("start"), stop.alias("stop"), found.alias("found"),
                            F.right(F.get(own["beside"], i), F.lit(24)).alias("before"), F.left(F.get(own["beside"], i + 1), F.lit(4)).alias("after"))

        return _with(widths, lambda w: F.transform(_running(w, _add), span))

    return _with(cut, placed)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        def small(part: Column) -> Column:
            value = F.ltrim(part, F.lit("0"))
            return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)
        return found.contains(":") | F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _fixed(text: Column) -> Column:
    """All spans of the fixed patterns, by kind and place."""
    has_digit = text.rlike("[0-9]")

    def of(kind: str) -> Column:
        spans = F.filter(_matches(text, kind, FIXED[kind]), lambda span: _valid(kind, span["found"]))
        return F.when(text.contains(NEEDS[kind]) if kind in NEEDS else has_digit, spans).otherwise(_empty())

    return F.concat(*map(of, KINDS))


def _loose(text: Column, fixed: Column) -> Column:
    """Candidates that touch no span of the fixed patterns."""
    may_hold = {"email": text.contains("at)") | text.contains("at]") | text.contains("at}"), "ip": text.contains(":")}
    found = [F.when(may_hold.get(kind, text.rlike("[0-9]{3}")), _matches(text, kind, LOOSE[kind])).otherwise(_empty())
             for kind in KINDS]

    def apart(spans: Column) -> Column:
        """In the order of their starts, a candidate meets a fixed span if one before it stops later or one after it starts earlier."""
        def line(span: Column, is_fixed: bool) -> Column:
            return F.struct(span["start"].alias("start"), F.lit(is_fixed).alias("fixed"), span["stop"].alias("stop"), span.alias("span"))

        def free(all_spans: Column) -> Column:
            stops = _running(F.transform(all_spans, lambda s: F.when(s["fixed"], s["stop"]).otherwise(0)), _highest)
            starts = F.reverse(_running(F.reverse(F.transform(all_spans, lambda s: F.when(s["fixed"], -s["start"]).otherwise(-(1 << 31) + 1))), _highest))
            marked = F.arrays_zip(all_spans.alias("own"), stops.alias("stops"), starts.alias("starts"))
            kept = F.filter(marked, lambda m: ~m["own"]["fixed"] & (m["stops"] <= m["own"]["start"]) & (-m["starts"] >= m["own"]["stop"]))
            return F.transform(kept, lambda m: m["own"]["span"])

        lined = F.array_sort(F.concat(F.transform(fixed, lambda s: line(s, True)), F.transform(spans, lambda s: line(s, False))))
        return F.when((F.size(spans) > 0) & (F.size(fixed) > 0), _with(lined, free)).otherwise(spans)

    return _with(F.concat(*found), apart)


def _per_kind(span: Column, make) -> Column:
    return F.coalesce(*[F.when(span["kind"] == kind, make(kind)) for kind in KINDS])


def _votes(span: Column) -> Column:
    """1 for personal data, 0 against, -1 abstains: format, gazetteer, words before, edges."""
    edges = span["before"].rlike(r"[\p{L}0-9_/=-]$") | span["after"].rlike(r"^[\p{L}0-9_/=-]")
    return F.array(
        _per_kind(span, lambda kind: _valid(kind, span["found"])).cast("int"),
        _per_kind(span, lambda kind: span["found"].rlike(GAZETTEER[kind])).cast("int"),
        F.when(span["before"].rlike(AGAINST), 0).when(_per_kind(span, lambda k: span["before"].rlike(CONTEXT[k])), 1).otherwise(-1),
        F.when(edges, 0).otherwise(1))


def _features(span: Column, votes: Column) -> Column:
    """What the classifier sees of a span: a few classes, so their number is fixed."""
    before, after = F.right(span["before"], F.lit(1)), F.left(span["after"], F.lit(1))

    def edge(char: Column) -> Column:
        return (F.when(char == "", "end").when(char.rlike(r"\s"), "blank").when(char.rlike(r"\p{L}"), "letter")
                .when(char.rlike("[0-9]"), "digit").otherwise("mark"))

    return F.array(F.concat(F.lit("before:"), edge(before)), F.concat(F.lit("after:"), edge(after)),
                   F.concat(F.lit("digits:"), F.least(F.lit(20), F.length(_digits(span["found"]))).cast("string")),
                   F.concat(F.lit("format:"), votes[0].cast("string")), F.concat(F.lit("words:"), votes[2].cast("string")))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + of(v))


def _probability(state: Column, votes: Column) -> Column:
    def joint(side: str, share: Column) -> Column:
        given = F.zip_with(votes, state[side], lambda vote, rate: F.when(vote == 1, rate).when(vote == 0, 1 - rate).otherwise(1.0))
        return F.aggregate(given, share, lambda product, g: product * g)
    return _with(joint("slip", 1 - state["share"]), lambda no: _with(joint("hit", state["share"]), lambda yes: yes / (yes + no)))


def _estimated(rows: Column) -> Column:
    """The share of personal data and each labeler's rate of votes for it, when right and when not."""
    start = F.struct(F.lit(0.5).alias("share"), F.array_repeat(F.lit(0.8), LABELERS).alias("hit"),
                     F.array_repeat(F.lit(0.3), LABELERS).alias("slip"))

    def step(state: Column, _: Column) -> Column:
        judged = F.transform(rows, lambda r: _with(_probability(state, r["votes"]), lambda p: F.struct(
            r["votes"].alias("votes"), (r["n"] * p).alias("yes"), (r["n"] * (1 - p)).alias("no"))))

        def rates(own: Column, side: str) -> Column:
            def rate(j: Column) -> Column:
                cast = _sum(own, lambda r: F.when(F.get(r["votes"], j) >= 0, r[side]).otherwise(0.0))
                return (_sum(own, lambda r: F.when(F.get(r["votes"], j) == 1, r[side]).otherwise(0.0)) + 1) / (cast + 2)
            return F.transform(F.sequence(F.lit(0), F.lit(LABELERS - 1)), rate)

        return _with(judged, lambda own: F.struct(
            ((_sum(own, lambda r: r["yes"]) + 1) / (_sum(own, lambda r: r["yes"] + r["no"]) + 2)).alias("share"),
            rates(own, "yes").alias("hit"), rates(own, "no").alias("slip")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def train(docs: DataFrame) -> dict[str, float]:
    """Weights of the span classifier by ``kind|feature``, learnt from all documents.

    The tally has a row for each combination of votes and features that occurs; both
    come from fixed lists, so its size does not grow with the documents.
    """
    text = F.coalesce("text", F.lit(""))
    spans = (docs.where(F.col("text").rlike("[0-9@]|at[)\\]}]")).select(text.alias("text"), _fixed(text).alias("fixed"))
             .select(F.explode(F.concat("fixed", _loose(F.col("text"), F.col("fixed")))).alias("span")))
    tally = (spans.select("span", _votes(F.col("span")).alias("votes"))
             .select(F.col("span.kind").alias("kind"), "votes", _features(F.col("span"), F.col("votes")).alias("features"))
             .groupBy("kind", "votes", "features").agg(F.count(F.lit(1)).cast("double").alias("n")))
    by_kind = tally.groupBy("kind").agg(F.collect_list(F.struct("votes", "features", "n")).alias("rows"))
    judged = (by_kind.select("kind", "rows", _estimated(F.col("rows")).alias("state"))
              .select("kind", F.explode("rows").alias("row"), "state")
              .select("kind", F.col("row.features").alias("features"), (F.col("row.n")).alias("n"),
                      _probability(F.col("state"), F.col("row.votes")).alias("p")))
    weight = F.log((F.sum(F.col("n") * F.col("p")) + 1) / (F.sum(F.col("n") * (1 - F.col("p"))) + 1))
    overall = judged.groupBy("kind").agg(weight.alias("weight")).select(F.concat("kind", F.lit("|")).alias("name"), "weight")
    each = (judged.select("kind", "n", "p", F.explode("features").alias("feature")).groupBy("kind", "feature")
            .agg(weight.alias("weight")).select(F.concat("kind", F.lit("|"), "feature").alias("name"), "weight"))
    return {r["name"]: r["weight"] for r in overall.unionByName(each).collect()}


def with_personal_data(docs: DataFrame, model: dict[str, float]) -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``spans``, arrays by kind and place.

    ``spans`` has the fixed ones and the candidates that the classifier accepts. Each has
    ``kind, start, stop`` in code points (``stop`` excluded). A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    weights = F.create_map(*[F.lit(x) for pair in [*model.items(), ("", 0.0)] for x in pair])

    def accepted(span: Column) -> Column:
        # A feature's weight is its log-odds; what all of the kind share counts once.
        def odds(base: Column) -> Column:
            found = _with(_votes(span), lambda votes: _features(span, votes))
            return F.aggregate(found, base, lambda total, f: total + F.coalesce(weights[F.concat(span["kind"], F.lit("|"), f)], base) - base)
        return _with(F.coalesce(weights[F.concat(span["kind"], F.lit("|"))], F.lit(0.0)), odds) > 0

    def ordered(spans: Column) -> Column:
        place = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
                                                      s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(place), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    return (docs.withColumn("fixed_spans", _fixed(text))
            .withColumn("spans", F.concat("fixed_spans", F.filter(_loose(text, F.col("fixed_spans")), accepted)))
            .withColumns({"fixed_spans": ordered(F.col("fixed_spans")), "spans": ordered(F.col("spans"))}))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed_spans, spans`` for every row of ``docs``.

    Only ``doc_id`` and ``text`` are read, so other columns may have any name. Null and
    empty texts have no spans; repeated rows stay; an empty table gives an empty result.
    """
    return with_personal_data(docs.select("doc_id", "text"), train(docs)).drop("text")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    Touching or overlapping spans become one mark, named for the first. All columns,
    rows and texts without personal data stay as they are.
    """
    text = F.col("text")

    def cleaned(own: Column) -> Column:
        """The text between spans and their marks. Cut from short pieces, as finding a place takes longer the farther in it lies."""
        def between(start: Column, stop: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            near = F.slice(own["pieces"], first + 1, F.floor(stop / PIECE).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * PIECE + 1, F.greatest(F.lit(0), stop - start))

        def marked(stops: Column) -> Column:
            def part(span: Column, i: Column) -> Column:
                at = F.coalesce(F.get(stops, i - 1), F.lit(0))
                return F.when(span["start"] >= at, F.concat(between(at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
            return F.concat(F.array_join(F.transform(own["spans"], part), ""), between(F.element_at(stops, -1), F.length(text)))

        return _with(_running(F.transform(own["spans"], lambda s: s["stop"]), _highest), marked)

    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    whole = F.struct(spans.alias("spans"), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), 0).alias("pieces"))
    found = with_personal_data(docs.select(F.struct("*").alias("row"), "text"), train(docs))
    changed = found.select("row", F.when(F.size("spans") > 0, _with(whole, cleaned)).otherwise(text).alias("text"))
    return changed.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
