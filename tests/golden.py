"""Golden dataset, small enough to verify by hand. Each reading exercises one rule."""

from tests.support import at, make_reading, station

STATIONS = [
    station("A", "  Alpha "),
    station("B", "Beta"),
    station("C", "Gamma"),
    station("D", "Delta"),
    station("E", "Epsilon"),
]

READINGS = [
    make_reading("A", "08:00", 5, 5),
    make_reading("A", "08:05", 0, 10),
    make_reading("A", "08:10", 0, 10, last_reported=at("08:05")),
    # A gap of exactly 15 minutes continues the episode. The recovery reading then sets its end time.
    make_reading("A", "08:25", 0, 10, last_reported=at("08:05")),
    make_reading("A", "08:32", 3, 7, last_reported=at("08:30")),
    # A 16-minute gap starts a new episode, which goes from empty to full and never closes.
    make_reading("A", "08:55", 0, 10),
    make_reading("A", "09:11", 0, 10, last_reported=at("08:55")),
    make_reading("A", "09:16", 10, 0),
    # A null bike count is treated as empty. The non-operating reading makes B active but does not split its episode.
    make_reading("B", "08:00", None, 8, last_reported=None),
    make_reading("B", "08:05", 4, 4, (1, 0, 1)),
    make_reading("B", "08:10", 0, 8),
    make_reading("B", "08:15", 0, 0),
    make_reading("B", "08:20", 2, 6, (1, None, 1)),
    make_reading("B", "08:25", 9, 9, (0, 1, 1)),
    # C never has bikes, E is always full, and X is missing from STATIONS.
    make_reading("C", "08:00", 0, 20),
    make_reading("E", "08:00", 12, 0),
    make_reading("X", "08:00", 0, 5),
]
