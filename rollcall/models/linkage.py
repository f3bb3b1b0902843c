"""Entity resolution: cluster registrations and traced records into persons.

Records are reduced to *profiles* of normalised fields. A profile has one *variant* for each
additional known number, name or postcode. Variants that share a blocking key form a *block*. An
unsupervised match model is fitted to pairs within blocks, and the connected components of the
high-confidence links become persons. The patient id on a traced record is never used for linking,
so it can be used to validate the result.

A profile belongs to about ten blocks, most of which produce the same candidate pairs. Blocks
therefore hold only references: the stored profile's ``row`` id and the variant's index, ``place``.
Field values are joined in once per distinct pair.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    md5,
    nullif,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)

from rollcall.files.scratch import stage
from rollcall.functions.dates import try_parse_date
from rollcall.functions.identifiers import is_plausible_identifier
from rollcall.functions.text import blank_to_null, extract_digits, remove_chars
from rollcall.layouts import NAME_FIELDS
from rollcall.models.crowd_search import find_spanning_pairs
from rollcall.models.likeness import FIELD_MATCH_RULES, levels
from rollcall.models.match_weights import MatchModel, AgreementPatterns
from rollcall.operators.extract import is_manual
from rollcall.operators.graphs import connected_components
from rollcall.operators.joins import broadcast_if_small
from rollcall.operators.matching import is_traced
from rollcall.operators.ordering import last_per_key, number_rows, top_per_key
from rollcall.settings import DEFAULTS, Settings

MIN_CONFIDENCE = 0.9
# The model is trained on all pairs from blocks with at most this many members.
MAX_TRAINING_BLOCK_SIZE = 100

_NAME_AND_ALIAS_FIELDS = (*NAME_FIELDS, "alias_first_name", "alias_last_name")
_LINKAGE_FIELDS = (
    "nhs_no",
    *_NAME_AND_ALIAS_FIELDS,
    "birth_date",
    "gender",
    "postcode",
)

# Profiles are compared if they agree on every part of any one key. No field is in every key, so one
# bad value cannot hide a match. Each key is selective enough that a block is usually one person.
_BLOCKING_KEYS = (
    ("x.nhs_no",),
    ("x.nhs_no", "x.birth_date"),
    ("x.nhs_no", "x.last_name"),
    (
        "x.birth_date",
        "least(x.first_name, x.last_name)",
        "greatest(x.first_name, x.last_name)",
    ),
    ("x.birth_date", "x.first_name", "coalesce(x.alias_last_name, x.last_name)"),
    ("x.birth_date", "x.last_name", "coalesce(x.alias_first_name, x.first_name)"),
    ("x.birth_date", "soundex(x.first_name)", "soundex(x.last_name)"),
    ("x.birth_date", "x.postcode", "x.first_name"),
    ("x.birth_date", "x.postcode", "x.last_name"),
    ("x.first_name", "x.last_name", "x.postcode"),
)

# Initial EM probabilities for the mismatch, fuzzy match and exact match levels.
_INITIAL_MODEL = MatchModel(
    match_share=0.5,
    m=dict.fromkeys(FIELD_MATCH_RULES, (0.05, 0.05, 0.9)),
    u=dict.fromkeys(FIELD_MATCH_RULES, (0.9, 0.05, 0.05)),
)

# The large tables are mostly hashes, digits and ids, which the default codec compresses poorly.
_stage_compressed = partial(stage, compression="zstd")


@dataclass(frozen=True)
class LinkageResult:
    """The output of record linkage.

    Attributes:
        model: the fitted match model.
        links: matched profile pairs ``a, b`` with their ``confidence``. For oversized blocks, this
            is a subset of the links that yields the same connected components.
        persons: every record with its ``profile_id`` and ``person_id``, plus the target and
            confidence of its profile's strongest link (both null if the profile has no links).
    """

    model: MatchModel
    links: DataFrame
    persons: DataFrame


def build_registration_records(
    numbers: DataFrame,
    demographics: DataFrame,
    addresses: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each registered patient's latest record, preferring manual entries, and its variants.

    Each additional national number, name or postcode produces one variant: the latest record with
    only that value replaced. The variant count therefore grows linearly, not combinatorially, even
    for a catch-all registration with many values.
    """

    def get_preferred_values(
        df: DataFrame, order_by: list[str], columns: list[str]
    ) -> DataFrame:
        flagged = df.filter("patient_id is not null").withColumn(
            "manual", is_manual(settings)
        )
        preferred = last_per_key(flagged, ["patient_id"], [*order_by, *columns])
        return preferred.select("patient_id", *columns)

    is_national = col("number_group_id").isin(*settings.national_groups.values())
    plausible_numbers = numbers.filter(
        is_national & is_plausible_identifier(extract_digits("number"))
    ).withColumns(
        {
            "nhs_no": extract_digits("number"),
            "is_nhs": col("number_group_id") == settings.nhs_group,
        }
    )
    order_columns = ["manual", "modified_date"]
    demographic_columns = [*NAME_FIELDS, "date_of_birth", "gender"]
    sources = [
        (plausible_numbers, ["is_nhs", "manual", "created_date"], ["nhs_no"]),
        (demographics, order_columns, demographic_columns),
        (addresses.filter("postcode <> ''"), order_columns, ["postcode"]),
    ]
    latest = stage(
        reduce(
            lambda a, b: a.join(b, "patient_id", "full"),
            starmap(get_preferred_values, sources),
        )
    )
    additional_variants = _build_additional_variants(
        latest, [(df, columns) for df, _, columns in sources]
    )
    records = latest.withColumn("is_newest", lit(True)).unionByName(
        additional_variants.withColumn("is_newest", lit(False))
    )
    projected = records.selectExpr(
        "'registration' as record_type",
        "string(patient_id) as record_id",
        "string(patient_id) as patient_id",
        "is_newest",
        "nhs_no",
        *NAME_FIELDS,
        "string(null) as alias_first_name",
        "string(null) as alias_last_name",
        "string(date_of_birth) as birth_date",
        "string(gender) as gender",
        "postcode",
    )
    return _normalise_records(projected, settings).withColumn(
        "profile", expr("'patient:' || record_id")
    )


def build_traced_records(
    matched: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one record per successful lookup. Records with identical fields share a profile."""
    projected = matched.filter(is_traced()).selectExpr(
        "'trace' as record_type",
        "concat(file_name, ':', line_no) as record_id",
        "patient_id",
        "true as is_newest",
        *(f"traced_{field} as {field}" for field in _LINKAGE_FIELDS),
    )
    # Records without a usable NHS number may agree only on nulls, so each gets its own profile.
    profile_key = to_json(
        struct(*_LINKAGE_FIELDS, expr("if(nhs_no is null, record_id, null) as own"))
    )
    return _normalise_records(projected, settings).withColumn(
        "profile", md5(profile_key)
    )


def link_records(
    records: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    settings: Settings = DEFAULTS,
    model: MatchModel | None = None,
    max_training_block_size: int = MAX_TRAINING_BLOCK_SIZE,
) -> LinkageResult:
    """Cluster records from ``build_registration_records`` and ``build_traced_records`` by person.

    The clusters are the same as from scoring all pairs in every block, regardless of block size.
    If no ``model`` is given, one is fitted on blocks of up to ``max_training_block_size`` members.

    A catch-all registration's additional variants mostly belong to other people and would link them
    all transitively. A registration with more than ``settings.catch_all_variants`` variants is
    therefore linked on its latest variant only.
    """
    records = _stage_compressed(records)
    profile_variants = _stage_compressed(
        _build_profiles(records, settings.catch_all_variants)
    )
    profiles = _stage_compressed(
        number_rows(profile_variants.drop("variants"), ["profile"], "profile_id")
    )
    profile_ids = profiles.select("row", "profile_id")

    members = _assign_blocks(profile_variants)
    keyed_blocks = _collect_block_members(members, max_training_block_size).withColumn(
        "keyed", lit(True)
    )
    random_blocks = _collect_block_members(
        _assign_random_blocks(profiles), max_training_block_size
    ).withColumn("keyed", lit(False))
    blocks = _stage_compressed(keyed_blocks.union(random_blocks))
    pairs = _generate_candidate_pairs(
        blocks.filter("crowd is null"), profile_variants.join(profile_ids, "row")
    )
    comparisons = _stage_compressed(_compute_comparison_vectors(pairs))
    model = (model or _fit_match_model(comparisons)).monotone()
    oversized_blocks = blocks.filter("keyed and crowd is not null").selectExpr(
        "crowd as block"
    )
    if n_oversized := oversized_blocks.count():
        oversized_members = members.join(
            broadcast_if_small(oversized_blocks, n_oversized), "block", "left_semi"
        )
        oversized_members = oversized_members.join(profile_ids, "row").selectExpr(
            "block", f"{_variant_with_id_sql('variant')} as x"
        )
        spanning_pairs = find_spanning_pairs(
            stage(oversized_members), model, min_confidence
        )
        comparisons = comparisons.union(
            _compute_comparison_vectors(spanning_pairs.withColumn("keyed", lit(True)))
        )
    confidence = F.max(model.match_probability()).alias("confidence")
    scored = comparisons.filter("keyed and a < b").groupBy("a", "b").agg(confidence)
    links = stage(scored.filter(col("confidence") >= min_confidence))

    resolved = profiles.join(_cluster_profiles(links), "profile_id", "left")
    latest = records.filter("is_newest")
    persons = latest.join(resolved, "profile").selectExpr(
        "record_type",
        "record_id",
        "patient_id",
        "profile_id",
        "coalesce(component, profile_id) as person_id",
        "linked_to",
        "confidence",
    )
    return LinkageResult(model, links, persons)


def _build_additional_variants(
    latest: DataFrame, sources: list[tuple[DataFrame, list[str]]]
) -> DataFrame:
    """Return a variant of each patient's ``latest`` row per alternative value set in a source."""
    tagged = (
        df.select("patient_id", *columns).distinct().withColumn("kind", lit(source_id))
        for source_id, (df, columns) in enumerate(sources)
    )
    known_values = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
    )
    source_by_column = {
        column: source_id
        for source_id, (_, columns) in enumerate(sources)
        for column in columns
    }
    renamed = latest.withColumnsRenamed(
        {column: f"newest_{column}" for column in source_by_column}
    )
    variants = known_values.join(renamed, "patient_id").withColumns(
        {
            c: expr(f"if(kind = {source_id}, {c}, newest_{c})")
            for c, source_id in source_by_column.items()
        }
    )
    matches_latest = " and ".join(
        f"{column} <=> newest_{column}" for column in source_by_column
    )
    return variants.filter(f"not ({matches_latest})").select(latest.columns)


def _normalise_records(records: DataFrame, settings: Settings) -> DataFrame:
    """Standardise formatting and null out placeholder values, which would cause false matches."""
    digits = extract_digits("nhs_no")
    birth_date = try_parse_date(nullif("birth_date", lit(settings.filler_birth_date)))
    postcode = blank_to_null(remove_chars(upper("postcode"), " ,"))
    return records.withColumns(
        {
            "nhs_no": when(is_plausible_identifier(digits), digits),
            **{
                field: blank_to_null(regexp_replace(upper(field), r"\P{L}", ""))
                for field in _NAME_AND_ALIAS_FIELDS
            },
            "birth_date": birth_date.cast("string"),
            "gender": expr("map('1', 'M', 'M', 'M', '2', 'F', 'F', 'F')[gender]"),
            "postcode": nullif(
                postcode, remove_chars(lit(settings.filler_postcode), " ")
            ),
        }
    )


def _build_profiles(records: DataFrame, max_variants: int) -> DataFrame:
    """Collect each profile's distinct ``variants``, latest first, and assign a unique ``row`` id.

    Profiles with more than ``max_variants`` keep only the latest variant. The row ids are
    non-deterministic, so materialise the result before using them.
    """
    # Exclude profiles clearly over the limit first, so no task collects a catch-all's variants.
    additional_variants = records.filter("not is_newest")
    variant_counts = additional_variants.groupBy("profile").agg(
        count_distinct(xxhash64(*_LINKAGE_FIELDS)).alias("n")
    )
    catch_all_profiles = stage(
        variant_counts.filter(f"n > {max_variants}").select("profile")
    )
    eligible_variants = additional_variants.join(
        broadcast_if_small(catch_all_profiles), "profile", "left_anti"
    )
    variant_sql = f"struct(not is_newest as is_further, {', '.join(_LINKAGE_FIELDS)})"
    aggregated = (
        records.filter("is_newest")
        .unionByName(eligible_variants)
        .groupBy("profile")
        .agg(expr(f"sort_array(collect_set({variant_sql})) as known"))
    )
    drop_flag_sql = f"v -> struct({', '.join(f'v.{field} as {field}' for field in _LINKAGE_FIELDS)})"
    variant_arrays = aggregated.selectExpr(
        "profile",
        f"array_distinct(transform(known, {drop_flag_sql})) as every",
        f"transform(filter(known, v -> not v.is_further), {drop_flag_sql}) as newest",
    )
    return variant_arrays.selectExpr(
        "profile",
        "monotonically_increasing_id() as row",
        "size(newest) > 0 as has_newest",
        f"if(size(every) <= {max_variants}, every, newest) as variants",
    )


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and block, with the first matching variant and its index."""
    keys_sql = ", ".join(
        f"if({' and '.join(f'{part} is not null' for part in key)}, "
        f"xxhash64({key_index}, {', '.join(key)}), null)"
        for key_index, key in enumerate(_BLOCKING_KEYS)
    )
    with_blocks = profiles.selectExpr(
        "*", f"flatten(transform(variants, x -> array({keys_sql}))) as blocks"
    )
    exploded = with_blocks.selectExpr("*", "posexplode_outer(blocks) as (at, block)")
    deduplicated = exploded.filter("array_position(blocks, block) = at + 1")
    variant_index = f"int(at div {len(_BLOCKING_KEYS)})"
    return deduplicated.selectExpr(
        "block",
        "row",
        f"{variant_index} as place",
        f"variants[{variant_index}] as variant",
    )


def _assign_random_blocks(profiles: DataFrame) -> DataFrame:
    """Assign each profile's latest variant to one extra pseudo-random ``block``.

    These blocks supply the non-matching pairs needed to estimate how often fields agree by chance
    (the u probabilities). They never produce links.
    """
    random_block_sql = (
        f"pmod(xxhash64(profile_id), {profiles.count() // 2 + 1}) as block"
    )
    return profiles.filter("has_newest").selectExpr(
        random_block_sql, "row", "0 as place"
    )


def _collect_block_members(members: DataFrame, max_size: int) -> DataFrame:
    """Collect the ``members`` of each block of size 2 to ``max_size``.

    Oversized blocks return only their key, in ``crowd``. Detecting one takes ``max_size + 1``
    members, so no task needs to shuffle more rows than that per block.
    """
    capped_members = top_per_key(members, ["block"], ["row"], max_size + 1, "turn")
    blocks = capped_members.groupBy("block").agg(
        expr("collect_list(struct(row, place)) as members")
    )
    return blocks.filter("size(members) > 1").selectExpr(
        f"if(size(members) <= {max_size}, members, null) as members",
        f"if(size(members) > {max_size}, block, null) as crowd",
    )


def _generate_candidate_pairs(blocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Generate all variant pairs ``x, y`` within each block, deduplicated across blocking keys."""
    exploded = blocks.selectExpr("keyed", "members", "inline(members)")
    all_pairs = exploded.selectExpr(
        "keyed", "row", "place", "inline(members) as (other_row, other_place)"
    )
    # Partition by row so that the deduplication and the first join share one shuffle.
    pairs = all_pairs.filter("row < other_row").repartition("row").distinct()
    variant_sql = _variant_with_id_sql("variants[place]")
    with_left_variant = pairs.join(profiles, "row").selectExpr(
        "keyed", f"{variant_sql} as x", "other_row as row", "other_place as place"
    )
    return with_left_variant.join(profiles, "row").selectExpr(
        "keyed", "x", f"{variant_sql} as y"
    )


def _variant_with_id_sql(variant: str) -> str:
    """Build a SQL struct of the profile id followed by the variant's fields."""
    return f"struct(profile_id, {', '.join(f'{variant}.{name} as {name}' for name in _LINKAGE_FIELDS)})"


def _compute_comparison_vectors(pairs: DataFrame) -> DataFrame:
    """Return the ordered profile ids ``a, b`` and per-field agreement levels of each pair."""
    ids_sql = "x.profile_id, y.profile_id"
    return pairs.selectExpr(
        f"least({ids_sql}) as a", f"greatest({ids_sql}) as b", "keyed", *levels()
    )


def _fit_match_model(comparisons: DataFrame) -> MatchModel:
    """Fit on one row per profile pair, using each field's highest level across their variants."""
    max_levels = comparisons.groupBy("a", "b").agg(
        *(F.max(field).alias(field) for field in FIELD_MATCH_RULES)
    )
    return _INITIAL_MODEL.fit(
        AgreementPatterns.count(max_levels, list(FIELD_MATCH_RULES))
    )


def _cluster_profiles(links: DataFrame) -> DataFrame:
    """Return each linked profile's strongest link and ``component`` (the cluster's lowest id).

    A person's profiles usually form a clique. Contracting each profile into its lowest neighbour
    resolves cliques in one step, so only the remaining clusters need further iterations.
    """
    edges = links.selectExpr(
        "stack(2, a, b, b, a) as (profile_id, linked_to)", "confidence"
    )
    aggregated = edges.groupBy("profile_id").agg(
        expr("min(least(profile_id, linked_to)) as node"),
        expr("max(struct(confidence, linked_to)) as strongest"),
    )
    linked_profiles = _stage_compressed(
        aggregated.select("profile_id", "node", "strongest.*")
    )
    contracted_edges = links.select("a", "b")
    for endpoint in ("a", "b"):
        nodes = linked_profiles.selectExpr(f"profile_id as {endpoint}", "node")
        contracted_edges = (
            contracted_edges.join(nodes, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    clustered = linked_profiles.join(
        connected_components(contracted_edges), "node", "left"
    )
    return clustered.withColumn("component", coalesce("component", "node")).drop("node")
