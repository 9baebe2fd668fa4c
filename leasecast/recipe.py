"""Modelling constants. Changing them makes saved models and examples incomparable with new ones."""

import string

from leasecast.schema import HIGH, LOW, MEDIUM

# City bounding box, in degrees. Bounds are exclusive.
CITY_LONGITUDES = (-74.05, -73.75)
CITY_LATITUDES = (40.55, 40.95)

# Neighborhood clustering: the cluster count, the ID for points outside the bounding box, and the
# stopping criteria (converged once no center moves further than the tolerance, in degrees).
NUM_NEIGHBORHOODS = 20
OUTSIDE_CITY_NEIGHBORHOOD = NUM_NEIGHBORHOODS
CLUSTER_MAX_ITERATIONS = 10_000
CLUSTER_TOLERANCE = 1e-4

# Price per room: the bounds that room counts are clamped to, and the weight of a bathroom.
MIN_BEDROOMS, MAX_BEDROOMS = 1.0, 4.0
MAX_BATHROOMS = 2.0
BATHROOM_WEIGHT = 0.5

# Delimiters for tokenizing descriptions: ASCII punctuation and ASCII whitespace. Listed one by one
# because Java regex uses a lookup table for single characters but tests classes and ranges in turn.
TERM_SEPARATORS = "".join(
    rf"\x{ord(c):02x}" for c in string.punctuation + string.whitespace
)

# Manager track-record codes, keyed by (classes present, dominant class).
TRACK_RECORD_CODES = {
    ("low", "low"): 0,
    ("low medium", "low"): 1,
    ("low medium high", "low"): 2,
    ("low high", "low"): 3,
    ("low medium", "medium"): 4,
    ("low medium high", "medium"): 5,
    ("medium", "medium"): 6,
    ("medium high", "medium"): 7,
    ("low high", "high"): 8,
    ("medium high", "high"): 9,
    ("low medium high", "high"): 10,
    ("high", "high"): 11,
}
UNSEEN_CODE = -1

# Resampling: per-class sampling rates (expected copies of each example) and seeds.
OVERSAMPLING_RATES = {LOW: 0.55, MEDIUM: 2, HIGH: 6}
UNDERSAMPLING_RATES = {LOW: 0.55, MEDIUM: 0.35, HIGH: 1}
NO_RESAMPLING_RATES = {LOW: 1, MEDIUM: 1, HIGH: 1}
SAMPLING_SEEDS = {LOW: 123456, MEDIUM: 111111, HIGH: 222222}

# Train/validation split.
TRAINING_FRACTION = 0.7
SPLIT_SEED = 11

# Random forest hyperparameters.
FOREST_TREES = 500
FOREST_DEPTH = 10
FOREST_BINS = 32
FOREST_IMPURITY = "gini"
FOREST_SLOTS_PER_SPLIT = 6

# Declared number of categories for each categorical feature, keyed by feature index:
# neighborhood, month, day, hour, bathrooms, bedrooms and the first 19 tag flags.
CATEGORICAL_ARITIES = {
    0: 21,
    2: 12,
    3: 32,
    4: 24,
    5: 15,
    6: 9,
    **dict.fromkeys(range(7, 26), 2),
}

# Random seed for all model fitting.
FIT_SEED = 7
