"""Domain constants shared across the library."""

# Gender and age groups, in the order used by probability arrays and submissions.
CLASSES = (
    "F23-",
    "F24-26",
    "F27-28",
    "F29-32",
    "F33-42",
    "F43+",
    "M22-",
    "M23-26",
    "M27-28",
    "M29-31",
    "M32-38",
    "M39+",
)

# First-level models, in the input order of the second-level model.
MODELS = (
    "boosted_activity",
    "boosted_handset",
    "net_activity",
    "net_handset",
    "extra_trees",
    "random_forest",
)

TRAIN = "train"
TEST = "test"
HELD_OUT = "held_out"
NEW = "new"
SPLITS = (TRAIN, TEST)

# A device may appear in both splits, so feature rows need a composite key.
DEVICE_KEY = ("split", "device_id")

# Sentinel for missing values in feature columns.
MISSING = -1

# Feature columns, in the order of the feature table's schema.
HANDSET_CODES = ("phone_brand", "device_model")
HANDSET_POPULARITY = ("phone_brand_occurence", "device_model_occurence")
ACTIVITY_FLAGS = ("app", "label", "category")
ACTIVITY_TOTALS = ("device_occur", "sum_of_labels", "sum_of_app", "sum_of_category")
ACTIVITY_FEATURES = (
    HANDSET_CODES + HANDSET_POPULARITY + ACTIVITY_FLAGS + ACTIVITY_TOTALS
)
