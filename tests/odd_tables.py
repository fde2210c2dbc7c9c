"""A small synthetic dataset in which nearly every row is an edge case."""

import json

from tests.builders import make_session

NO_BREAK_SPACE = chr(0x00A0)
WIDE_SPACE = chr(0x3000)


def make_request_body(store_id, *items, **fields) -> str:
    line_items = [
        {"product_id": product_id, "quantity": quantity}
        for product_id, quantity in items
    ]
    return json.dumps({"store_id": store_id, "items": line_items, **fields})


_SHOP_ROWS = {
    "countries": [
        (1, 'Côte d\'Or, "Nord"', "2023-01-01"),
        (2, "Avalon", "2023-01-01 00:00:00.000001"),
        (3, "avalon", "2023-01-01"),
        (4, "", "2023-01-01"),
        (5, " two\r\nlines ", "2023-01-01"),
    ],
    "stores": [
        (1, "big", "2023-08-31 23:59:59.999999", 1),
        (2, "x" * 255, "2024-02-29", 2),
        (3, "early", "2024-06-01", 3),
        (4, "nowhere", "2024-01-01", 99),
        (5, "idle", "2024-01-01", 2),
        (6, "before-2024", "2023-09-01", 4),
        (7, "back\\slash", "2024-01-01", 4),
    ],
    "products": [
        (10, "kettle", "15.00", 1),
        (11, "kettle", "49.99", 1),
        (12, "", "0.00", 1),
        (20, "lamp", "50.00", 2),
        (21, "yacht", "99999999.99", 2),
        (30, "book", "8.00", 3),
        (40, "pin", "7.99", 4),
        (60, "sofa", "1500.00", 6),
        (70, "rug", "0.01", 7),
        (90, "orphan", "1500.01", 98),
    ],
    "shop_orders": [
        (1, 1, "2023-12-31 23:59:59.999999", 1),
        (2, 2, "2024-01-01 00:00:00", 1),
        (3, 3, "2024-01-07 23:00:00", 2),
        (4, 9, "2024-01-08 01:00:00", 2),
        (5, 0, "2024-03-04 10:00:00", 3),
        (6, 1, "2024-03-05 10:00:00", 4),
        (7, 1, "2024-03-06 10:00:00", 97),
        (8, 1, "2023-10-01 02:00:00", 6),
        (9, 1, "2024-11-30 23:59:59.5", 1),
        (10, 2, "2024-12-01 00:00:00", 1),
        (11, 1, "2024-12-02 09:00:00.1", 7),
        (12, 1, "2024-12-02 09:00:00.9", 7),
        (13, 1, "2024-12-03 09:00:00", 1),
        (14, 1, "2024-12-03 10:00:00", 1),
        (2**40, 1, "2024-07-04 12:00:00", 2),
    ],
    "order_items": [
        (1, 1, 10, 2),
        (2, 2, 11, 1),
        (3, 2, 10, 0),
        (4, 2, 20, 3),
        (5, 3, 20, -2),
        (6, 4, 21, 2_000_000),
        (7, 5, 30, 1),
        (8, 6, 40, 1),
        (9, 7, 10, 1),
        (10, 8, 60, 1),
        (11, 9, 12, 5),
        (12, 10, 90, 1),
        (13, 10, 999, 1),
        (14, 11, 70, 1),
        (15, 12, 70, 2),
        (16, 14, 999, 1),
        (17, 500, 10, 4),
        (18, 2**40, 20, 1),
    ],
}

_ORDER_SERVICE_ROWS = {
    "order_requests": [
        (7, 100, "2025-01-03 08:00:00.25", make_request_body(2, (20, "3"), type=3)),
        (1, 100, "2025-01-01 10:15:00", make_request_body(1, (11, 1), (10, 2.7))),
        (2, 101, "2025-01-01 10:45:00", make_request_body(1, type=9)),
        (3, 2**40, "2025-01-02 00:00:00", make_request_body(2, (21, -1))),
        (4, 500, "2025-01-02 00:00:01", make_request_body(1, (11, " +2 "))),
        (5, 2, "2025-01-02 05:00:00", make_request_body(1)),
        (6, 102, "2025-01-02 05:10:00", None),
        (8, 100, "2025-01-04 08:00:00", make_request_body(1, (10, 1), (20, 1))),
        (9, 103, "2025-01-04 08:01:00", make_request_body(4, (40, 1))),
        (1, 100, "2025-01-01 10:15:00", make_request_body(1, (11, 1), (10, 2.7))),
        (
            10,
            104,
            "2025-01-04 08:02:00",
            make_request_body(1, (10, 1), (11, 1), (10, 1)),
        ),
        (11, 105, "2025-01-04 08:03:00", make_request_body(1, (10, "two"))),
        (12, 106, "2025-01-04 08:04:00", '{"store_id": 1, "items": [{"product_id": 10'),
        (13, 107, "2025-01-04 08:05:00", '{"items": []}'),
        (14, 108, "2025-01-04 08:06:00", '{"store_id": 1, "items": null}'),
        (15, 109, "2025-01-04 08:07:00", make_request_body(1, (10, None))),
        (6, 102, "2025-01-02 05:10:00", None),
        (16, 101, "2025-01-05 23:00:00", make_request_body(7, (70, 5), type=2)),
    ],
    "order_calls": [
        (1, 10, "sync", "2024-12-05 10:00:00.7"),
        (2, 10, "sync", "2024-12-04 10:00:00"),
        (3, 2, "sync", "2024-11-15 10:00:00"),
        (4, 13, "sync", "2024-12-05 11:00:00"),
        (5, 777, "sync", "2024-12-05 11:00:00"),
        (6, 11, "SYNC", "2024-12-05 11:00:00"),
        (7, 10, "get", "2024-12-01 00:00:00"),
        (8, 11, "get", "2024-12-06 00:00:00"),
        (9, 6, "get", "2024-12-06 00:00:00"),
        (10, 777, "get", "2024-12-06 00:00:00"),
        (8, 11, "get", "2024-12-06 00:00:00"),
        (1, 10, "sync", "2024-12-05 10:00:00.7"),
    ],
    "order_searches": [
        (1, None, None, None, None, None),
        (2, "", "", None, None, 3),
        (3, "Avalon", None, None, None, 2_000_000_000),
        (4, "avalon ", None, None, None, None),
        (5, None, "Unknown", None, None, 0),
        (6, None, None, "0", "0", -1),
        (7, None, "Standard", "100", "10", 5),
        (8, None, None, None, "0", 1),
    ],
}

_BEHAVIOR_ROWS = {
    "user_sessions": [
        make_session(
            "ann",
            "2024-11-30 23:00:00",
            "Kettle",
            viewed_categories=["home", "home", None],
        ),
        make_session(
            "ann",
            "2024-12-01 01:00:00",
            "kettle",
            session_duration=5,
            conversion_event=True,
        ),
        make_session(
            "ann",
            "2024-12-01 01:00:00",
            "kettle",
            session_duration=5,
            conversion_event=True,
        ),
        make_session(
            "ann",
            "2024-12-31 23:59:59.999999",
            f"{NO_BREAK_SPACE}cheap{WIDE_SPACE}laptop\n",
        ),
        make_session(
            "Ann",
            "2024-11-01 00:00:00",
            "tv",
            viewed_categories=[],
            clicked_product_ids=[],
        ),
        make_session(
            "bob", "2024-10-31 23:59:59", "WHOLESALE yoga", clicked_product_ids=[None]
        ),
        make_session(
            "bob",
            "2025-01-01 00:00:00",
            "",
            session_duration=-3,
            viewed_categories=["a,b"],
        ),
        make_session(
            "bob",
            "2024-12-15 10:00:00",
            None,
            viewed_categories=["sports", 'q"\nx', " Home"],
        ),
        make_session(
            "",
            "2024-12-02 10:00:00",
            "ЧАЙНИК 🎁",
            purchase_amount=9.5,
            conversion_event=True,
        ),
        make_session(
            None,
            "2024-12-02 10:00",
            "laptop",
            clicked_product_ids=["p_10", "p_010", "P_10"],
        ),
        make_session(
            "cy",
            None,
            "laptop",
            clicked_product_ids=["p_10", "p_10", "p_10\n", f"p_{2**99}"],
        ),
        make_session(
            "di",
            "2024-11-10 10:00:00",
            "up down",
            viewed_categories=["books", "clothing"],
        ),
        make_session(
            "di",
            "2024-11-20 10:00:00",
            "  🎁🎁 ",
            purchase_amount=3.0,
            conversion_event=False,
        ),
        make_session(
            'é, "ed"',
            "2024-12-20 05:00:00",
            "designer laptop laptop best price",
            viewed_categories=["electronics"],
            search_filters_used=[{"facet": "size", "choice": None}, None],
        ),
        make_session(
            "twin1", "2024-12-09 12:00:00", "yoga", clicked_product_ids=["p_20"]
        ),
        make_session(
            "twin2", "2024-12-09 12:00:00", "yoga", clicked_product_ids=["p_20"]
        ),
        make_session(None, None),
    ],
    "segment_labels": [
        (9, "ann", 1, 'Collectors, "Gold"'),
        (1, "ann", 2, "Old"),
        (2, "bob", 2, "Browsers"),
        (3, "Ann", 1, "browsers"),
        (4, "", -1, "Unknown"),
        (5, "nobody", 3, "Browsers"),
        (6, "twin1", 2**33, "Twins"),
        (7, "bob", 2, "Browsers"),
        (8, "di", 2, ""),
    ],
    "word_vectors": [
        ("kettle", [1.0, 0.0, 0.5]),
        ("laptop", [0.0, 2.0, 0.1]),
        ("yoga", [-0.3, 0.0, 1.0]),
        ("up", [0.5, 0.5, 0.5]),
        ("down", [-0.5, -0.5, -0.5]),
    ],
    "topic_vectors": [
        ("budget", [1.0, 0.0, 0.0, 2.0]),
        ("fashion", [0.0, 1.0, 0.0, 0.0]),
        ("home", [0.0, 0.0, 1.0, 0.0]),
        ("sports", [0.5, 0.5, 0.0, 0.0]),
        ("tech", [0.0, 3.0, 3.0, 1.0]),
    ],
}

EDGE_CASE_TABLES = {**_SHOP_ROWS, **_ORDER_SERVICE_ROWS, **_BEHAVIOR_ROWS}
