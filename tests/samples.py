"""Small synthetic test tables with edge cases and intentionally malformed lines."""

import random


def make_log_line(
    host: str = "a.example",
    time: str = "01/Aug/1995:00:00:01",
    request: str = "GET /index.html HTTP/1.0",
    code: int | str = 200,
    size: int | str = 100,
) -> str:
    return f'{host} - - [{time} -0400] "{request}" {code} {size}'


def make_pixel_line(x: int | str, y: int, samples: list) -> str:
    return " ".join(str(item) for item in (x, y, *samples))


EDGE_CASE_LOG_LINES = [
    make_log_line(request="GET /no-protocol"),
    make_log_line(request="GET /blank-at-end HTTP/1.0 "),
    make_log_line(request="GET /two-blanks  HTTP/1.0"),
    make_log_line(request="GET /tab\tHTTP/1.0"),
    make_log_line(request='GET /with"quote HTTP/1.0'),
    make_log_line(request='GET /ends-in-quote"'),
    make_log_line(request="GET /\u00e9t\u00e9/\U0001f600?q=\uff5e HTTP/1.1", code=404),
    make_log_line(request="GET /\u00e9t\u00e9/\uff5e HTTP/1.1", code=404),
    make_log_line(request=f"GET /{'long' * 2000} HTTP/1.1"),
    make_log_line(host="A.EXAMPLE", size="-"),
    make_log_line(host="\u00fc[x].example", code="007"),
    make_log_line(size='12 "http://elsewhere.example/" "agent 1.0"'),
    make_log_line(time="29/Feb/1996:23:59:59", code=404),
    make_log_line(time="14/Mar/2021:02:30:00", code=404),
    make_log_line(time="10/Oct/1582:12:00:00"),
    *[make_log_line(size="9" * 18)] * 12,
]

MALFORMED_LOG_LINES = [
    None,
    "",
    "server restarted",
    " " + make_log_line(),
    make_log_line()[:50],
    make_log_line(request="GET /a b HTTP/1.0"),
    make_log_line(request="GET"),
    make_log_line(time="29/Feb/1995:00:00:00"),
    make_log_line(time="31/Apr/1995:00:00:00"),
    make_log_line(time="00/Apr/1995:00:00:00"),
    make_log_line(time="01/aug/1995:00:00:00"),
    make_log_line(time="1/Aug/1995:00:00:00"),
    make_log_line(time="01/Aug/0000:00:00:00"),
    make_log_line(time="01/Aug/1995:24:00:00"),
    make_log_line(time="01/Aug/1995:00:60:00"),
    make_log_line(time="01/Aug/1995:00:00:60"),
    make_log_line(size="12kb"),
    make_log_line(size="-5"),
    make_log_line(size="1" * 19),
    make_log_line(size="\u0661\u0662"),
    make_log_line(code=20),
]

MALFORMED_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "?",
    "+1",
    ".5",
    "1.",
    "1e100",
    " 1",
    "1d",
    "0x1",
    "1" * 19,
]


def _generate_log_lines(rng: random.Random) -> list:
    valid_lines = [
        make_log_line(
            host=rng.choice(["busy.example", f"h{rng.randrange(40)}.example"]),
            time=f"{rng.choice(['30/Jul', '31/Jul', '01/Aug', '30/Aug'])}/1995:{rng.randrange(24):02d}:15:00",
            request=f"GET /p{int(rng.paretovariate(0.4))} HTTP/1.0",
            code=rng.choice([200, 200, 304, 404]),
            size=rng.randrange(5000),
        )
        for _ in range(400)
    ]
    return (
        valid_lines
        + [make_log_line(host="ten.example")] * 10
        + EDGE_CASE_LOG_LINES
        + MALFORMED_LOG_LINES
    )


def _generate_song_lines(rng: random.Random) -> list:
    features = [[round(rng.uniform(0, 0.6), 4) for _ in range(12)] for _ in range(80)]
    lines = [
        ",".join(map(str, [1950 + int(50 * f[0] + 20 * rng.random()), *f]))
        for f in features
    ]
    trailing_features = ",0.25" * 11
    edge_cases = [
        f"2001,1e-1{trailing_features}",
        f"2001.0,-2.5E-01{trailing_features}",
        lines[0],
        lines[0] + ",0.1",
        "2001" + trailing_features,
        None,
        "",
    ]
    return (
        lines
        + edge_cases
        + [f"1900,{number}{trailing_features}" for number in MALFORMED_NUMBERS]
    )


def _generate_ad_lines(rng: random.Random) -> list:
    def generate_field(field_index: int) -> str:
        edge_cases = ["", "1", "01", "a", "A", " ", "\u00e9", "\uff5e", "\U0001f600"]
        return rng.choice([*edge_cases, f"v{rng.randrange(9 * field_index + 1)}"])

    lines = [
        rng.choice("\t,").join(
            [
                rng.choice("0001"),
                *map(generate_field, range(rng.choice([3, 13, 13, 14]))),
            ]
        )
        for _ in range(120)
    ]
    rare_category_lines = [f"1,only{k}" for k in range(30)]
    return (
        lines
        + rare_category_lines
        + [
            "1,",
            "0,x,1" + "," * 10,
            '0,"a,b"\tc',
            lines[0],
            "1",
            "2,a",
            "01,a",
            " 1,a",
            "",
            None,
        ]
    )


def _generate_rating_lines(rng: random.Random) -> list:
    user_ids = [0, *range(2**32 + 1, 2**32 + 30), *range(1, 30)]
    movie_ids = [*range(1, 12), 2**33, 99]
    valid_lines = [
        f"{rng.choice(user_ids)}::{rng.choice(movie_ids)}::{rng.randrange(2, 11) / 2}::15000000"
        for _ in range(300)
    ]
    popular_movie_lines = [
        f"{rng.choice(user_ids[3:30])}::{movie_id}::{4 + k % 2}"
        for movie_id in (1, 2, 3, 2**33)
        for k in range(510)
    ]
    edge_cases = [
        "7::007::4:::late",
        "7::4::3.5e0::",
        "7::4",
        "7::4::4:",
        "7:::4::4",
        "-7::4::4",
        "7,4,4",
        None,
        "",
    ]
    return (
        valid_lines
        + popular_movie_lines
        + edge_cases
        + [f"7::4::{number}::1" for number in MALFORMED_NUMBERS]
    )


def _generate_catalog_tables(rng: random.Random) -> dict[str, list]:
    def generate_text(num_words: int) -> str:
        return " ".join(
            rng.choice(["kit", "the", f"w{int(rng.paretovariate(0.35)) % 300}"])
            for _ in range(num_words)
        )

    texts = [generate_text(rng.randrange(3, 20)) for _ in range(40)]
    shop_lines = ['"id","title","description","manufacturer","price"']
    shop_lines += [
        f'"s{k}","Item m{k}","{text}",maker{k % 4},9.99' for k, text in enumerate(texts)
    ]
    feed_lines = ["id,name,description,manufacturer,price"]
    feed_lines += [
        f'f{k},"{text.upper()[:40]}","{generate_text(4)} {f"m{k}" * (k % 3 > 0)}",,'
        for k, text in enumerate(texts)
    ]
    shop_lines += [f"copy{k},same old kit,,," for k in range(12)] + [
        f"near{k},same old kit n{k},,," for k in range(8)
    ]
    feed_lines += [f"copy{k},kit old same,,," for k in range(15)] + [
        f"near{k},same old kit u{k},,," for k in range(8)
    ]
    edge_cases = [
        "mute,,,,",
        "stopped,The,a the,,",
        "plain,kit,,,",
        '"q""uoted,id","12"" w1 disc","back\\",w2,',
        "accent,caf\u00e9 \u0130stanbul \u212aelvin snake_case,,,",
        "twice,first w3 w4,,,",
        "twice,second w3 w5 w5,,,",
        'twice,"cut short,,,',
        "id,again,,,",
        '"",w1,,,',
        "four,w1,,",
        "six,w1,,,,",
        'stray,12" w1,,,',
        'after,"w1"x,,,',
        None,
        "",
    ]
    outlier_lines = [
        f'long,"{" ".join(f"w{k % 700}" for k in range(3000))}",,,',
        "alone,unmatched_word,,,",
    ]
    gold_lines = [
        '"shop_id","feed_id"',
        *(f's{k},"f{k}"' for k in range(35)),
        '"s1",f1',
        "s1,f2",
        "mute,mute",
        "ghost,f1",
    ]
    gold_lines += [
        "copy3,copy5",
        '"q""uoted,id","q""uoted,id"',
        "shop_id,x",
        "shop_id,",
        "s1;f1",
        "s1,f1,sure",
        ",f1",
        None,
    ]
    return {
        "shop_catalog": shop_lines + edge_cases + outlier_lines[:1],
        "feed_catalog": feed_lines + edge_cases + outlier_lines,
        "gold_lines": gold_lines,
    }


def _generate_pixel_lines(rng: random.Random) -> list:
    def generate_series() -> list[float]:
        baseline = rng.uniform(100, 900)
        direction = rng.randrange(5)
        gain = rng.uniform(0, 0.9)
        response = [gain * (t // 20 == direction) * (t % 20) / 20 for t in range(240)]
        return [
            round(baseline * (1 + value + rng.gauss(0, 0.02)), 1) for value in response
        ]

    lines = [
        make_pixel_line(x, y, generate_series())
        for x in range(7)
        for y in range(5)
        if (x, y) != (3, 3)
    ]
    return [
        *lines,
        lines[0],
        make_pixel_line(1, 1, generate_series()),
        make_pixel_line(2, 2, [0] * 240),
        make_pixel_line(8, 0, [4095] * 240),
        make_pixel_line(8, 1, [-300, 300] * 120),
        make_pixel_line(2**40, 2, [-value for value in generate_series()]),
        " \t" + make_pixel_line(9, 9, generate_series()).replace(" ", " \t ") + "  ",
        make_pixel_line(1, 1, [1] * 239),
        make_pixel_line(1, 1, [1] * 241),
        make_pixel_line("1.5", 1, [1] * 240),
        make_pixel_line(1, 1, ["nan"] + [1] * 239),
        None,
        "",
    ]


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "access_log": _generate_log_lines(rng),
        "song_lines": _generate_song_lines(rng),
        "ad_lines": _generate_ad_lines(rng),
        "rating_lines": _generate_rating_lines(rng),
        "new_rating_lines": [
            *(
                "0::1::4.1",
                "0::1::2.3",
                "500::2::3.3",
                "500::404::5",
                f"{2**40}::5::1.2",
            ),
            *("500::x::1", None),
        ],
        "movie_lines": [
            *(f"{k}::Film {k % 2} ::Drama" for k in range(1, 14)),
            f'{2**33}::"\u00c9t\u00e9", Part: 2',
            "004::Renamed::Drama|War",
            "5::",
            "6:::colon::x",
            "7",
            "x::Bad",
            None,
        ],
        **_generate_catalog_tables(rng),
        "stop_words": ["the", "a", "the", None, "", "Kit", "old ", "isn't", "back\\"],
        "pixel_lines": _generate_pixel_lines(rng),
        "aggregation_weights": [
            (0, 0, 1.0),
            (0, 239, -0.5),
            (0, 240, 9.0),
            (3, -1, 2.0),
            (7, 5, 0.25),
            (-2, 1, 1.0),
        ],
    }
