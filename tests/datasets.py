"""Small input tables for the tests. All names, results and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

RESOURCES = ("standings", "matches", "scorers", "teams")
NOON = datetime(2026, 11, 2, 12, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STAGING_SCHEMA = {
    "source_file": pa.string(),
    "ingestion_timestamp": _TIMESTAMP_TYPE,
    "raw_data": pa.string(),
}
SCHEMAS = {
    "api_responses": {
        "response_id": pa.int64(),
        "run_id": pa.string(),
        "topic": pa.string(),
        "logical_date": pa.date32(),
        "attempt": pa.int32(),
        "fetched_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        "reset_seconds": pa.string(),
        "body": pa.string(),
    },
    "bronze_objects": {
        "object_id": pa.int64(),
        "source_file": pa.string(),
        "resource": pa.string(),
        "league": pa.string(),
        "season": pa.int32(),
        "landed_at": _TIMESTAMP_TYPE,
        "raw_data": pa.string(),
    },
    **{f"{resource}_raw": _STAGING_SCHEMA for resource in RESOURCES},
    "config_competitions": {"league": pa.string()},
    "config_seasons": {"season": pa.int32()},
}

INVALID_JSON_SAMPLES = [
    "",
    " \n",
    '{"a":',
    '{"a":1} x',
    "{}{}",
    "{'a':1}",
    "[1,]",
    "{}]",
    "<html>é</html>",
]


def write_inputs(input_dir, **tables) -> str:
    """Append one file to every input table in ``input_dir``; it is empty if no rows are given."""
    for name in SCHEMAS:
        add_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def add_file(input_dir, table_name, rows) -> Path:
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    path = table_dir / f"{uuid4().hex}.parquet"
    pq.write_table(arrow_table, path)
    return path


def read_rows(input_dir, table_name) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet").to_pylist()


def key_of(resource, league="PL", season=2024) -> str:
    return f"{league}/{season}/{league}_{resource}_{season}.json"


def as_text(document):
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def staged(resource, document, league="PL", season=2024, at=NOON) -> dict:
    return {
        "source_file": key_of(resource, league, season),
        "ingestion_timestamp": at,
        "raw_data": as_text(document),
    }


def delivery(object_id, resource, document, league="PL", season=2024, at=NOON) -> dict:
    return {
        "object_id": object_id,
        "source_file": key_of(resource, league, season),
        "resource": resource,
        "league": league,
        "season": season,
        "landed_at": at,
        "raw_data": as_text(document),
    }


def response(
    response_id, topic, body, status=200, at=NOON, year=2024, run="daily"
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run,
        "topic": topic,
        "logical_date": date(year, 9, 1),
        "attempt": 1,
        "fetched_at": at,
        "status_code": status,
        "reset_seconds": "60" if response_id % 2 else None,
        "body": as_text(body),
    }


def match(
    match_id, home, away, score=(None, None), when="2024-08-17T23:30:00Z", **overrides
) -> dict:
    winner = None
    if None not in score:
        winner = (
            "DRAW"
            if score[0] == score[1]
            else ["AWAY_TEAM", "HOME_TEAM"][score[0] > score[1]]
        )
    return {
        "id": match_id,
        "utcDate": when,
        "status": "FINISHED" if winner else "TIMED",
        "matchday": 1,
        "stage": "REGULAR_SEASON",
        "competition": {"id": 9},
        "season": {"id": 70},
        "homeTeam": {"id": home},
        "awayTeam": {"id": away},
        "score": {"winner": winner, "fullTime": {"home": score[0], "away": score[1]}},
        **overrides,
    }


def make_valid_documents() -> dict:
    """Build one document per resource: two teams, three players, one finished and one scheduled match."""
    header = {
        "filters": {"season": 2024},
        "competition": {"id": 9, "name": "Test League", "code": "PL", "type": "LEAGUE"},
        "season": {"id": 70, "startDate": "2024-08-16", "currentMatchday": 2},
    }
    squad = [
        {
            "id": 1,
            "name": "Ari Stone",
            "position": "Offence",
            "dateOfBirth": "2000-02-29",
        },
        {"id": 2, "name": "Kit Marsh", "position": "Goalkeeper"},
    ]
    ari = {"id": 1, "firstName": "Ariel", "lastName": "Stone", "position": "Winger"}
    nilo = {"id": 3, "firstName": None, "lastName": "Nilo", "position": "Midfield"}

    def make_standing(position, team_id, won, scored, conceded):
        results = {
            "playedGames": 1,
            "won": won,
            "draw": 0,
            "lost": 1 - won,
            "points": 3 * won,
        }
        goals = {
            "goalsFor": scored,
            "goalsAgainst": conceded,
            "goalDifference": scored - conceded,
        }
        return {"position": position, "team": {"id": team_id}, **results, **goals}

    def make_scorer(player, team_id, goals, assists):
        stats = {"playedMatches": 1, "goals": goals, "assists": assists}
        return {"player": player, "team": {"id": team_id}, **stats}

    table = [make_standing(1, 57, 1, 2, 1), make_standing(2, 58, 0, 1, 2)]
    records_by_resource = {
        "matches": [
            match(1001, 57, 58, (2, 1), referees=[{"id": 5, "name": "Robin Vale"}]),
            match(1002, 58, 57, when="2025-01-04T15:00:00Z"),
        ],
        "teams": [
            {"id": 57, "name": "Alder FC", "founded": 1901, "squad": squad},
            {"id": 58, "name": "Birch United", "squad": []},
        ],
        "scorers": [
            make_scorer({**ari, "section": "Offence", "shirtNumber": 9}, 57, 2, 0),
            make_scorer(nilo, 58, 1, None),
        ],
        "standings": [{"stage": "REGULAR_SEASON", "type": "TOTAL", "table": table}],
    }
    return {
        resource: {**header, resource: records}
        for resource, records in records_by_resource.items()
    }


def make_staged_league(documents=None) -> dict:
    documents = documents or make_valid_documents()
    return {
        f"{name}_raw": [staged(name, document)] for name, document in documents.items()
    }


def generate_edge_case_tables(seed=1) -> dict:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    """Samples all values from low-cardinality domains to force every kind of collision."""

    LEAGUES = ("PL", "pl", "CL", "A1")
    YEARS = (2023, 2024, 2025, 2026)
    NAMES = (
        "Ash",
        "ash",
        "Ash ",
        "",
        "Zo\u00eb",
        "Zoe\u0308",
        "\uffee",
        "😀",
        'O"Neil\n1.50',
    )
    KICKOFFS = (
        "2023-03-04T15:00:00Z",
        "2024-08-17T15:00:00Z",
        "2024-08-17T18:00:00Z",
        "2024-08-31T23:30:00-02:00",
        "2025-05-05T12:00:00Z",
        "2026-01-01T00:30:00+01:00",
        "2026-01-01T00:00:00Z",
        "2019-12-31T23:59:59Z",
        "2030-12-30T12:00:00Z",
        "2030-12-31T12:00:00Z",
    )

    def tables(self):
        keys = [(league, year) for league in self.LEAGUES for year in self.YEARS]
        tables = {
            f"{resource}_raw": [
                staged(
                    resource, self.document(resource), *key, at=self.instant(hours=12)
                )
                for key in self.sample(keys, 13)
            ]
            for resource in RESOURCES
        }
        return {
            **tables,
            "bronze_objects": self.with_copies(
                [self.delivery(n * 9973) for n in range(120)]
            ),
            "api_responses": self.with_copies([self.response(n) for n in range(300)]),
            "config_competitions": [
                {"league": code} for code in ("PL", "PL", None, "pl", "XX")
            ],
            "config_seasons": [
                {"season": year} for year in (2024, 2024, None, 2025, 2026)
            ],
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def instant(self, **step):
        return NOON - timedelta(**step) * self.randrange(6)

    def payload(self, resource):
        if self.random() < 0.25:
            return self.choice(
                [None, "{}", "[]", " null ", "7", "😀" * 600, *INVALID_JSON_SAMPLES]
            )
        return self.document(resource if resource in RESOURCES else "matches")

    def delivery(self, object_id):
        resource = self.choice([*RESOURCES * 4, "odds", "Matches", None])
        key = self.choice(self.LEAGUES[1:]), self.choice(self.YEARS[2:])
        row = delivery(
            object_id, resource, self.payload(resource), *key, self.instant(hours=12)
        )
        null_columns = [
            column for column in ("source_file", "landed_at") if self.random() < 0.06
        ]
        return {**row, **dict.fromkeys(null_columns)}

    def response(self, response_id):
        resource = self.choice([*RESOURCES, "odds"])
        league = self.choice(self.LEAGUES[:3])
        nonstandard_templates = ["x/{}/{}", "/{}/{}", "c/{}/{}/", "{}/{}"]
        topic_template = self.choice(
            ["competitions/{}/{}"] * 12 + nonstandard_templates
        )
        return response(
            response_id,
            topic_template.format(league, resource),
            self.payload(resource),
            status=self.choice(
                [200] * 7 + [429, 429, 500, 599, None, None, 404, 400, 204, 600]
            ),
            at=self.instant(seconds=30)
            + self.choice([timedelta(), timedelta(microseconds=1)]),
            year=self.choice(self.YEARS),
            run=self.choice(["daily", "manual", "backfill", "Daily"]),
        )

    def document(self, resource):
        season = self.randrange(6)
        make_records = {
            "matches": lambda: self.array(self.match, 30),
            "teams": lambda: self.array(self.team, 4),
            "scorers": lambda: self.array(self.scorer, 30),
            "standings": lambda: self.array(self.block, 3),
        }[resource]
        document = self.object(
            filters=self.object(season=self.number(2023 + season % 4)),
            competition=self.object(
                id=self.id(2), name="League", code=self.choice(["A", "a"])
            ),
            season=self.object(
                id=self.number(season), currentMatchday=self.choice([1, 1, "2"])
            ),
            **{resource: make_records()},
        )
        return json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def object(self, **fields):
        """Return an object with shuffled fields, a few missing or null, or occasionally a malformed value."""
        if self.random() < 0.02:
            return self.choice([None, 5, "", "text", [1], {}])
        selected_names = [
            name
            for name in self.sample(list(fields), len(fields))
            if self.random() > 0.02
        ]
        return {
            name: fields[name] if self.random() > 0.02 else None
            for name in selected_names
        }

    def array(self, make_element, max_elements):
        if self.random() < 0.08:
            return self.choice([None, [], {"0": make_element()}, "none"])
        elements = [make_element() for _ in range(self.randint(1, max_elements))]
        return elements + elements[: self.randrange(2)]

    def number(self, value):
        return str(value) if self.random() < 0.15 else value

    def id(self, cardinality, start=0):
        return self.number(start + self.randrange(cardinality))

    def ref(self, cardinality):
        return self.object(id=self.id(cardinality))

    def name(self, default_index):
        return (
            self.choice(self.NAMES)
            if self.random() < 0.1
            else self.NAMES[default_index % 9]
        )

    def match(self):
        def make_referee():
            return self.object(
                id=self.id(4), name=self.choice(self.NAMES), nationality="North"
            )

        return self.object(
            id=self.id(120, 2**40),
            utcDate=self.choice(self.KICKOFFS),
            status=self.choice(["FINISHED"] * 9 + ["TIMED", "finished", None]),
            matchday=self.id(4),
            stage=self.choice(["LEAGUE", "LEAGUE", "FINAL"]),
            group=self.choice([None, None, "A"]),
            competition=self.ref(3),
            season=self.ref(7),
            homeTeam=self.ref(16),
            awayTeam=self.ref(16),
            score=self.object(
                winner=self.choice(
                    ["HOME_TEAM", "AWAY_TEAM", "DRAW"] * 3 + [None, "DRAW ", ""]
                ),
                duration="REGULAR",
                fullTime=self.object(home=self.id(5, -1), away=self.id(3)),
            ),
            referees=self.array(make_referee, 3),
        )

    def team(self):
        def make_squad_member():
            player_id = self.randrange(20)
            name = f"{self.name(player_id)} {self.name(0)}"
            return self.object(
                id=self.number(player_id), name=name, **self.person(player_id)
            )

        team_id = self.randrange(15)
        return self.object(
            id=self.number(team_id),
            name=self.name(team_id),
            venue=self.name(1),
            founded=self.number(1900),
            area=self.object(id=self.choice([9] * 9 + [10]), name="North"),
            squad=self.array(make_squad_member, 8),
        )

    def person(self, player_id):
        position = self.choice(["Offence", "Defence", None])
        date_of_birth = f"2000-01-{player_id}"
        return {
            "position": position,
            "dateOfBirth": date_of_birth,
            "nationality": self.name(2),
        }

    def scorer(self):
        player_id = self.randrange(26)
        stat_values = [0, 1, 1, 2, 9, -1, "3", 0.125, 2.5, None]
        return self.object(
            player=self.object(
                id=self.number(player_id),
                firstName=self.name(player_id),
                lastName=self.name(0),
                section="Offence",
                shirtNumber=self.id(2),
                **self.person(player_id),
            ),
            team=self.ref(16),
            **{
                key: self.choice(stat_values)
                for key in "playedMatches goals assists penalties".split()
            },
        )

    def block(self):
        def make_standing():
            stat_fields = (
                "position playedGames won draw lost goalsFor goalsAgainst".split()
            )
            return self.object(
                team=self.ref(16),
                form="W,D",
                points=self.id(4, -1),
                goalDifference=self.id(3, -1),
                **{field: self.id(2) for field in stat_fields},
            )

        return self.object(
            stage=self.choice(["LEAGUE", "LEAGUE", "FINAL"]),
            type=self.choice(["TOTAL"] * 4 + ["HOME", "total"]),
            table=self.array(make_standing, 10),
        )
