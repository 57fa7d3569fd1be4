"""Small input tables that cover the edge cases the jobs must handle.

All names, text and log lines are synthetic, and many are deliberately malformed.
"""

import random
from datetime import datetime

HOT_MOVIE, GUEST = 7, -5
MIDS = [*range(1, 58), -3, 2**40, 2**62]
UNKNOWN_MIDS = [900, 901]
UIDS = [GUEST, *range(1, 25), 2**35, -(2**33)]
NEW_UIDS = [500, 501, 502]

# The last second of December 2024 in UTC.
YEAR_END_TIMESTAMP = 1_735_689_599

WORDS = "the a night river Café café Москва 東京 42 x² don't stop-motion ghost king star war love".split()
GENRES = [
    "Drama",
    "Comedy",
    "Action",
    "Science Fiction",
    "Noir",
    "Western",
    "drama",
    "Supercalifragilistic",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    "||",
    "|Drama",
    "Drama||",
    "Drama|Drama",
    " Drama",
    "Noir||Western",
    "Noir|noir",
]
DATES = [
    "March 4, 1998",
    "December 31, 2030",
    "February 29, 2020",
    "1998-03-04",
    "May 07, 2001",
]
EDGE_CASE_DATES = [
    None,
    "",
    "1998",
    "February 30, 2001",
    "march 4, 1998",
    "2001-02-30",
    " 1998-03-04",
    "1998-3-4",
]
TAGS = [
    None,
    "",
    " ",
    "Funny",
    "funny",
    " funny ",
    "a|b",
    "🎬 classic",
    "ghost king",
    "￮",
    "𝒳",
]
NAMES = [
    "guest",
    "Guest",
    "Aa",
    "BB",
    "",
    " ",
    "🎬fan",
    "n" * 300,
    *(f"user{number}" for number in range(32)),
]
PREFERENCES = [
    None,
    [],
    [None],
    [None, "Noir"],
    [""],
    ["Science Fiction"],
    ["Drama", "Noir"],
    ["Opera", "western"],
]

MOVIE_LINES = [
    "mid^title^descri^duration^released^shoot^lang^genres^actors^directors",
    "",
    "1^First^d^90 minutes^r^1998^English^Drama^a^b",
    '1^\t"Again" ^^^^^^Drama|Noir^^b^surplus',
    "+002^ Padded ^d^m^r^s^l^g^a^ ",
    "3^Last field empty^d^m^r^s^l^g^a^",
    " 4^Blank in the id^d^m^r^s^l^g^a^b",
    "9223372036854775808^Id too large^d^m^r^s^l^g^a^b",
    "-9223372036854775808^Lowest id^d^m^r^s^l^Drama|Noir^a^b",
]
RATING_LINES = ["1,1,4.5,100", "1,1,4.5,100", "-2,2,+3,100,surplus", "3,77,0.25,007"]
BAD_RATING_LINES = [
    "",
    ",,,",
    "1,1,NaN,5",
    "1,1,4.,5",
    "1,1,.5,5",
    "1,1,1e1,5",
    "1,1,,5",
    "١,1,4,5",
    "1,1,4,5 ",
]
TAG_LINES = [
    "1,1, Funny ,5",
    "2,1,Funny,5",
    "1,1,,5",
    "1,2,a,b,5",
    "1,2,a,6,7",
    "1,77,lost,5",
    "1,1,short",
]

RATING_LOG_PREFIX = "MOVIE_RATING_PREFIX:"
EDGE_CASE_LOG_LINES = [
    None,
    "",
    "INFO started",
    f"x {RATING_LOG_PREFIX}",
    f"x {RATING_LOG_PREFIX}  ",
    RATING_LOG_PREFIX * 2,
    f"{RATING_LOG_PREFIX}{RATING_LOG_PREFIX}1|2|3.0|4",
    f"{RATING_LOG_PREFIX}1|2|3.0|4 {RATING_LOG_PREFIX}5|6|1.0|8",
    f"trace\n{RATING_LOG_PREFIX}\t1|3|4|{YEAR_END_TIMESTAMP}|surplus\n",
    f"{RATING_LOG_PREFIX.lower()}1|2|3.0|4",
    f"{RATING_LOG_PREFIX}1|x|3.0|4",
    f"{RATING_LOG_PREFIX}1|2|3.0",
    f"{RATING_LOG_PREFIX}1| 2|3.0|4",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = _RandomDataGenerator(7)
    return {
        "movies": [_generate_movie(rng, index, mid) for index, mid in enumerate(MIDS)],
        "ratings": rng.with_copies(
            [(rng.uid(), rng.mid(), rng.score(), rng.stored_ts()) for _ in range(500)]
        ),
        "movie_tags": rng.with_copies(
            [
                (rng.uid(), rng.mid(), rng.choice(TAGS), rng.stored_ts())
                for _ in range(150)
            ]
        ),
        "accounts": [
            (
                name,
                uid,
                rng.random() < 0.5,
                YEAR_END_TIMESTAMP * 1000,
                PREFERENCES[index % len(PREFERENCES)],
            )
            for index, (name, uid) in enumerate(
                zip(NAMES, [GUEST, *UIDS, *range(500, 520)])
            )
        ],
        "import_lines": _build_import_lines(),
        "server_log": list(
            enumerate(
                EDGE_CASE_LOG_LINES
                + rng.with_copies([_generate_log_line(rng) for _ in range(150)])
            )
        ),
        "rating_events": rng.with_copies(
            [_generate_event(rng, event_id) for event_id in range(200)]
        ),
        "user_actions": rng.with_copies(
            [_generate_action(rng, action_id) for action_id in range(240)]
        ),
        "search_requests": _build_requests(),
        "similar_movies": [
            (mid, _generate_neighbors(rng, mid)) for mid in MIDS[3:] + UNKNOWN_MIDS
        ],
        "movie_factors": _generate_factors(rng, MIDS[2:] + UNKNOWN_MIDS),
        "user_factors": _generate_factors(rng, UIDS[:12] + UIDS[-2:]),
    }


class _RandomDataGenerator(random.Random):
    def mid(self) -> int:
        return (
            HOT_MOVIE if self.random() < 1 / 3 else self.choice(MIDS[1:] + UNKNOWN_MIDS)
        )

    def uid(self) -> int:
        return GUEST if self.random() < 1 / 3 else self.choice(UIDS)

    def score(self) -> float:
        return self.choice(
            [0.5, 1.0, 2.5, 3.0, 3.0, 3.5, 4.0, 5.0, 5.0, 0.0, 0.25, 2.25, 10.0]
        )

    def ts(self) -> int:
        return YEAR_END_TIMESTAMP + self.choice([-40 * 86_400, -3, -2, -1, 0, 0, 1, 2])

    def stored_ts(self) -> int:
        return (
            self.ts() * 1000 + self.randrange(1000)
            if self.random() < 0.3
            else self.ts()
        )

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def text(self, max_words: int) -> str | None:
        return self.or_null(
            " ".join(self.choices(WORDS, k=self.randrange(max_words + 1)))
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_movie(rng: _RandomDataGenerator, index: int, mid: int) -> tuple:
    is_edge_case = index % 3 == 1
    genres = (
        EDGE_CASE_GENRES[index // 3 % len(EDGE_CASE_GENRES)]
        if is_edge_case
        else "|".join(rng.sample(GENRES, rng.randint(1, 3)))
    )
    released = (DATES + EDGE_CASE_DATES)[index % len(DATES + EDGE_CASE_DATES)]
    return (
        mid,
        rng.text(3),
        rng.text(30),
        "97 minutes",
        released,
        None,
        "",
        genres,
        rng.text(2),
        rng.text(1),
    )


def _build_import_lines() -> list[tuple]:
    files = [
        ("movies.csv", "movies", MOVIE_LINES),
        ("ratings-1.csv", "ratings", RATING_LINES),
        ("ratings-2.csv", "ratings", BAD_RATING_LINES + ["9,1,2.0,100"]),
        ("tags.csv", "tags", TAG_LINES),
    ]
    lines = [
        (name, kind, line) for name, kind, file_lines in files for line in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def _generate_log_line(rng: _RandomDataGenerator) -> str:
    return f"INFO {RATING_LOG_PREFIX}{rng.uid()}|{rng.mid()}|{rng.score()}|{rng.ts()}"


def _generate_event(rng: _RandomDataGenerator, event_id: int) -> tuple:
    uid = rng.choice(NEW_UIDS) if rng.random() < 0.1 else rng.uid()
    return (
        event_id,
        rng.or_null(uid),
        rng.or_null(rng.mid()),
        rng.or_null(rng.score()),
        rng.ts(),
    )


def _generate_action(rng: _RandomDataGenerator, action_id: int) -> tuple:
    kind_weights = {
        "newtag": 8,
        "pref": 8,
        "register": 4,
        "remove_rating": 2,
        "remove_account": 1,
        "remove_movie": 1,
    }
    (kind,) = rng.choices(list(kind_weights), list(kind_weights.values()))
    name = rng.or_null(
        rng.choice(
            ["guest", rng.choice(NAMES), rng.choice(["new", "New", "new 🎬", "late"])]
        )
    )
    arg = rng.choice(
        TAGS
        if kind == "newtag"
        else [None, "", ",", "Noir", "Noir, Drama,,", ",Western"]
    )
    return (
        action_id,
        kind,
        name,
        rng.or_null(rng.uid()),
        rng.or_null(rng.mid()),
        arg,
        rng.ts() * 1000 + 999,
    )


def _build_requests() -> list[tuple]:
    search_queries = [
        None,
        "",
        "?!",
        "the",
        "THE the",
        "ghost king",
        "King, ghost",
        "CAFÉ",
        "москва 東京",
        "don't",
        "unheard",
    ]
    genre_queries = [
        None,
        "",
        "drama",
        "DRAMA",
        " drama",
        "dram",
        "darma",
        "nior",
        "no",
        "wetsern",
        "supercalifrgilistik",
    ]
    requests = [
        *(("search", text, None) for text in search_queries),
        *(("genres", text, None) for text in genre_queries),
        *(
            ("like", None, mid)
            for mid in [None, HOT_MOVIE, HOT_MOVIE, *MIDS[-8:], *UNKNOWN_MIDS]
        ),
    ]
    return [
        (request_id, *request, datetime(2025, 1, 1))
        for request_id, request in enumerate(requests)
    ]


def _generate_neighbors(rng: _RandomDataGenerator, mid: int) -> list[tuple[int, float]]:
    n_neighbors = 45 if mid == HOT_MOVIE else rng.choice([0, 5, 30, 45])
    neighbor_mids = rng.sample(
        [other_mid for other_mid in MIDS + UNKNOWN_MIDS if other_mid != mid],
        n_neighbors,
    )
    return [
        (neighbor_mid, rng.choice([0.65, 0.7, 0.75, 0.9, 0.9, 1.0]))
        for neighbor_mid in neighbor_mids
    ]


def _generate_factors(rng: _RandomDataGenerator, ids: list[int]) -> list[tuple]:
    """Generate factor vectors around three centroids, including one zero vector and three identical vectors."""
    centroids = [[rng.gauss(0, 0.2) for _ in range(100)] for _ in range(3)]
    vectors = [
        [value + rng.gauss(0, 0.15) for value in rng.choice(centroids)] for _ in ids
    ]
    vectors[1:4] = [[0.0] * 100, vectors[4], vectors[4]]
    return list(zip(ids, vectors))
