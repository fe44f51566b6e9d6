"""Mappings from source JSON paths to warehouse columns.

This is the only module that defines the payload structure. The parsing schemas and the type audit
are derived from it.
"""

from pitchlake.operators.documents import Field, FlattenSpec

ID = "bigint"
INT = "int"
COUNT = "decimal(12,2)"

HEADERS = FlattenSpec(
    name="headers",
    resource="scorers",
    grain="",
    fields={
        "competition_id": Field("competition.id", ID),
        "competition_name": Field("competition.name"),
        "competition_code": Field("competition.code"),
        "competition_type": Field("competition.type"),
        "competition_emblem": Field("competition.emblem"),
        "season_id": Field("season.id", ID),
        "season_year": Field("filters.season"),
        "season_start_date": Field("season.startDate"),
        "season_end_date": Field("season.endDate"),
        "season_current_matchday": Field("season.currentMatchday"),
    },
)

TEAMS = FlattenSpec(
    name="teams",
    resource="teams",
    grain="teams[]",
    fields={
        "team_id": Field("teams[].id", ID),
        "area_id": Field("teams[].area.id", ID),
        "area_name": Field("teams[].area.name"),
        "area_code": Field("teams[].area.code"),
        "area_flag": Field("teams[].area.flag"),
        "team_name": Field("teams[].name"),
        "team_short_name": Field("teams[].shortName"),
        "team_tla": Field("teams[].tla"),
        "team_crest": Field("teams[].crest"),
        "team_address": Field("teams[].address"),
        "team_website": Field("teams[].website"),
        "team_founded": Field("teams[].founded"),
        "team_club_colors": Field("teams[].clubColors"),
        "team_venue": Field("teams[].venue"),
    },
)

SQUAD_PLAYERS = FlattenSpec(
    name="squad_players",
    resource="teams",
    grain="teams[].squad[]",
    fields={
        "player_id": Field("teams[].squad[].id", ID),
        "team_id": Field("teams[].id", ID),
        "season_id": Field("season.id", ID),
        "competition_id": Field("competition.id", ID),
        "player_name": Field("teams[].squad[].name"),
        "player_dateofbirth": Field("teams[].squad[].dateOfBirth"),
        "player_nationality": Field("teams[].squad[].nationality"),
        "player_position": Field("teams[].squad[].position"),
    },
)

SCORING_PLAYERS = FlattenSpec(
    name="scoring_players",
    resource="scorers",
    grain="scorers[]",
    fields={
        "player_id": Field("scorers[].player.id", ID),
        "team_id": Field("scorers[].team.id", ID),
        "season_id": Field("season.id", ID),
        "competition_id": Field("competition.id", ID),
        "first_name": Field("scorers[].player.firstName"),
        "last_name": Field("scorers[].player.lastName"),
        "player_dateofbirth": Field("scorers[].player.dateOfBirth"),
        "player_nationality": Field("scorers[].player.nationality"),
        "player_section": Field("scorers[].player.section"),
        "player_position": Field("scorers[].player.position"),
        "player_shirt_number": Field("scorers[].player.shirtNumber", INT),
    },
)

SCORERS = FlattenSpec(
    name="scorers",
    resource="scorers",
    grain="scorers[]",
    fields={
        **SCORING_PLAYERS.only(
            "player_id", "team_id", "season_id", "competition_id"
        ).fields,
        "played_matches": Field("scorers[].playedMatches", COUNT),
        "goals": Field("scorers[].goals", COUNT),
        "assists": Field("scorers[].assists", COUNT),
        "penalties": Field("scorers[].penalties", COUNT),
    },
)

# Competition and season come from each match record, not from the document header.
MATCHES = FlattenSpec(
    name="matches",
    resource="matches",
    grain="matches[]",
    fields={
        "competition_id": Field("matches[].competition.id", ID),
        "season_id": Field("matches[].season.id", ID),
        "match_id": Field("matches[].id", ID),
        "match_datetime": Field("matches[].utcDate", "timestamp"),
        "match_status": Field("matches[].status"),
        "match_matchday": Field("matches[].matchday", INT),
        "match_stage": Field("matches[].stage"),
        "match_group": Field("matches[].group"),
        "home_team_id": Field("matches[].homeTeam.id", ID),
        "away_team_id": Field("matches[].awayTeam.id", ID),
        "match_result": Field("matches[].score.winner"),
        "duration": Field("matches[].score.duration"),
        "home_team_score": Field("matches[].score.fullTime.home", INT),
        "away_team_score": Field("matches[].score.fullTime.away", INT),
    },
)

# The "refree" misspelling is kept because existing reports depend on these column names.
REFEREES = FlattenSpec(
    name="referees",
    resource="matches",
    grain="matches[].referees[]",
    fields={
        "match_id": Field("matches[].id", ID),
        "refree_id": Field("matches[].referees[].id", ID),
        "refree_name": Field("matches[].referees[].name"),
        "refree_nationality": Field("matches[].referees[].nationality"),
    },
)

STANDINGS = FlattenSpec(
    name="standings",
    resource="standings",
    grain="standings[].table[]",
    fields={
        "team_id": Field("standings[].table[].team.id", ID),
        "competition_id": Field("competition.id", ID),
        "season_id": Field("season.id", ID),
        "stage": Field("standings[].stage"),
        "type": Field("standings[].type"),
        "team_position": Field("standings[].table[].position", INT),
        "played_games": Field("standings[].table[].playedGames", INT),
        "form": Field("standings[].table[].form"),
        "won": Field("standings[].table[].won", INT),
        "draw": Field("standings[].table[].draw", INT),
        "lost": Field("standings[].table[].lost", INT),
        "points": Field("standings[].table[].points", INT),
        "goals_for": Field("standings[].table[].goalsFor", INT),
        "goals_against": Field("standings[].table[].goalsAgainst", INT),
        "goals_difference": Field("standings[].table[].goalDifference", INT),
    },
)

FLATTEN_SPECS = (
    HEADERS,
    TEAMS,
    SQUAD_PLAYERS,
    SCORING_PLAYERS,
    SCORERS,
    MATCHES,
    REFEREES,
    STANDINGS,
)
