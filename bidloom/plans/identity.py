"""Queries over the identity graph and the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import incremental, privacy
from bidloom.operators import friends, identity
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import components, build_statement
from bidloom.sources.friends import read_friendships, read_people

_IDENTIFIER_OCCURRENCES_SQL = (
    "SELECT event_number, unnest(ids) AS identifier FROM identified_events"
)
_FANOUTS_SQL = """
    SELECT identifier, max(n) AS fanout, sum(n)::BIGINT AS companions
    FROM (SELECT a.identifier, count(DISTINCT b.identifier) AS n
          FROM sightings a JOIN sightings b USING (event_number) WHERE a.identifier <> b.identifier
          GROUP BY a.identifier, split_part(b.identifier, ':', 1))
    GROUP BY identifier"""


def event_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's primary user id and its device identifiers in priority order."""
    return identity.event_identifiers(Dataset(spark, data_dir).events())


EVENT_IDENTIFIERS_SQL = build_statement(
    "SELECT sessionid, user_id, ids AS identifiers FROM identified_events"
)


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from each event's primary identifier to all its identifiers."""
    return identity.identity_edges(Dataset(spark, data_dir).events())


IDENTITY_EDGES_SQL = build_statement("SELECT DISTINCT src, dst FROM stored_links")


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device identifier to its resolved person (connected component)."""
    return identity.identity_map(Dataset(spark, data_dir).events())


IDENTITY_COMPONENTS_SQL = build_statement(
    "SELECT vertex AS identifier, component FROM identity_map"
)


def identity_components_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identity map without linking through high-fanout identifiers, such as placeholders."""
    return identity.guarded_identity_map(Dataset(spark, data_dir).events())


_GUARDED_VIEWS = {
    "sightings": _IDENTIFIER_OCCURRENCES_SQL,
    "fanouts": _FANOUTS_SQL,
    "usable_links": """
        SELECT max(identifier) OVER (PARTITION BY event_number) AS src, identifier AS dst
        FROM sightings WHERE identifier NOT IN (SELECT identifier FROM fanouts WHERE fanout > 5)""",
    "linked": components("usable_links"),
    "guarded": """SELECT vertex AS identifier, false AS blocked, component FROM linked
                  UNION ALL SELECT identifier, true, identifier FROM fanouts WHERE fanout > 5""",
}

IDENTITY_COMPONENTS_GUARDED_SQL = build_statement("FROM guarded", **_GUARDED_VIEWS)


def identity_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete opted-out people from the identity map and profile store, and return the remaining records."""
    dataset = Dataset(spark, data_dir)
    requests_path, events_path, profiles_path = dataset.paths(
        "opt_out_requests", "ad_events", "profile_days"
    )
    return privacy.identity_opt_out(
        spark,
        requests_path,
        dataset.output(),
        dataset.output(),
        events_path,
        profiles_path,
    )


IDENTITY_OPT_OUT_SQL = build_statement(
    """SELECT 'identity_map' AS store, identifier, NULL::DATE AS profile_day, component AS content
       FROM guarded ANTI JOIN erased USING (identifier)
       UNION ALL
       SELECT 'profiles', user_id, profile_day, coalesce(string_agg(piece, ',' ORDER BY place) FILTER (
           other IS NULL OR other NOT IN (FROM erased)), '')
       FROM pieces WHERE user_id NOT IN (FROM erased) GROUP BY user_id, profile_day""",
    **_GUARDED_VIEWS,
    pieces="""
        SELECT *, CASE WHEN regexp_matches(piece, ':0{1,9}$')
                       THEN regexp_replace(piece, ':0+$', '') END AS other
        FROM (SELECT user_id, profile_day, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
              FROM (SELECT *, string_split(tags, ',') AS parts FROM profile_days))""",
    both_links="""
        FROM (SELECT user_id AS src, other AS dst FROM pieces WHERE other IS NOT NULL
              UNION SELECT identifier, component FROM guarded)
        WHERE src NOT IN (SELECT identifier FROM guarded WHERE blocked)
          AND dst NOT IN (SELECT identifier FROM guarded WHERE blocked)""",
    persons=components("both_links"),
    asked="SELECT upper(identifier) AS identifier FROM opt_out_requests WHERE identifier IS NOT NULL",
    erased="""FROM asked UNION SELECT vertex FROM persons
              WHERE component IN (SELECT component FROM persons JOIN asked ON vertex = identifier)""",
)


def identity_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new logs into the saved identity map and flag identifiers whose component changed."""
    dataset = Dataset(spark, data_dir)
    return incremental.identity_incremental_merge(
        spark,
        dataset.path("ad_log_lines"),
        dataset.output(),
        initial_events=dataset.path("ad_events"),
    )


IDENTITY_INCREMENTAL_MERGE_SQL = build_statement(
    """SELECT vertex AS identifier, earlier.component AS old_component, linked.component,
              CASE WHEN earlier.component IS NULL THEN 'new'
                   WHEN earlier.component = linked.component THEN 'same' ELSE 'moved' END AS status
       FROM linked LEFT JOIN identity_map earlier USING (vertex)""",
    all_links="FROM stored_links UNION FROM logged_links",
    linked=components("all_links"),
)


def shared_identifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder, shared and cloned identifiers that would merge multiple devices into one profile."""
    return identity.high_fanout_identifiers(Dataset(spark, data_dir).events())


SHARED_IDENTIFIER_AUDIT_SQL = build_statement(
    """SELECT identifier, fanout, companions, count(*) AS events
       FROM fanouts JOIN sightings USING (identifier) WHERE fanout >= 2 GROUP BY ALL""",
    sightings=_IDENTIFIER_OCCURRENCES_SQL,
    fanouts=_FANOUTS_SQL,
)


def hashed_identifier_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw device ids to their MD5 and SHA-1 hashes from other channels."""
    return identity.hashed_links(Dataset(spark, data_dir).events())


_DIGESTS_SQL = """
    SELECT * FROM (
        SELECT raw_id, raw_id[:2] || upper(unnest([
                   'M:' || md5(raw_id[4:]), 'M:' || md5(lower(raw_id[4:])),
                   'S:' || sha1(raw_id[4:]), 'S:' || sha1(lower(raw_id[4:]))])) AS hashed_id
        FROM (SELECT DISTINCT identifier AS raw_id FROM sightings WHERE identifier[3] = ':'))
    WHERE hashed_id IN (SELECT identifier FROM sightings)"""

HASHED_IDENTIFIER_LINKS_SQL = build_statement(
    """SELECT DISTINCT raw_id, hashed_id,
              EXISTS (FROM sightings a JOIN sightings b USING (event_number)
                      WHERE a.identifier = raw_id AND b.identifier = hashed_id) AS seen_together
       FROM digests""",
    sightings=_IDENTIFIER_OCCURRENCES_SQL,
    digests=_DIGESTS_SQL,
)


def identity_components_with_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identity map with extra edges between raw ids and their hashes from other channels."""
    return identity.identity_map_with_digests(Dataset(spark, data_dir).events())


IDENTITY_COMPONENTS_WITH_DIGESTS_SQL = build_statement(
    "SELECT vertex AS identifier, component FROM linked",
    sightings=_IDENTIFIER_OCCURRENCES_SQL,
    digests=_DIGESTS_SQL,
    all_links="FROM stored_links UNION FROM digests",
    linked=components("all_links"),
)


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each connected component of the friend graph."""
    people_path, friendships_path = Dataset(spark, data_dir).paths(
        "people", "friendships"
    )
    return friends.friend_groups(
        read_people(spark, people_path), read_friendships(spark, friendships_path)
    )


FRIEND_GROUPS_SQL = build_statement(
    """SELECT *, count(*) OVER (PARTITION BY component) AS members
       FROM (SELECT person_id, coalesce(component, person_id) AS component, person_name, age
             FROM people LEFT JOIN linked ON vertex = person_id)""",
    linked=components("friendships"),
)


def common_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for each friendship as a measure of tie strength."""
    friendships = read_friendships(spark, Dataset(spark, data_dir).path("friendships"))
    return friends.common_friend_counts(friendships)


COMMON_FRIEND_COUNTS_SQL = build_statement(
    """SELECT src AS person_a, dst AS person_b, len(a.friends) AS friends_a,
              len(b.friends) AS friends_b, len(list_intersect(a.friends, b.friends)) AS common_friends
       FROM mutual JOIN circles a ON a.person = src JOIN circles b ON b.person = dst
       WHERE src < dst""",
    mutual="""SELECT * FROM (SELECT src, dst FROM friendships UNION SELECT dst, src FROM friendships)
              WHERE src <> dst""",
    circles="SELECT src AS person, list(dst) AS friends FROM mutual GROUP BY src",
)
