"""Football-player preset: column names, position classes and model settings.

The library itself is schema-independent; every operator takes column names
as arguments.  This module gathers the names and settings of the worked
example, predicting a player's position from skill ratings.
"""

from __future__ import annotations

# Identity of one rating row: a player in one game version and update.
KEY_COLS = ("player_id", "fifa_version", "fifa_update")

# Comma-separated positions, preferred position first.
POSITION_LIST_COL = "player_positions"

LABEL_COL = "label_position"

# The 27 skill ratings used as features, in the order of the prepared table.
FEATURES = (
    "pace",
    "shooting",
    "passing",
    "dribbling",
    "defending",
    "attacking_crossing",
    "attacking_finishing",
    "attacking_heading_accuracy",
    "attacking_short_passing",
    "attacking_volleys",
    "skill_dribbling",
    "skill_fk_accuracy",
    "skill_long_passing",
    "skill_ball_control",
    "movement_acceleration",
    "movement_sprint_speed",
    "movement_agility",
    "movement_balance",
    "power_shot_power",
    "power_stamina",
    "power_long_shots",
    "mentality_interceptions",
    "mentality_positioning",
    "mentality_penalties",
    "defending_marking_awareness",
    "defending_standing_tackle",
    "defending_sliding_tackle",
)

# Ratings that do not separate field positions and are dropped.
NON_DISCRIMINATIVE = (
    "overall",
    "skill_moves",
    "physic",
    "skill_curve",
    "movement_reactions",
    "power_jumping",
    "power_strength",
    "mentality_aggression",
    "mentality_vision",
    "mentality_composure",
)

# Goalkeeper-only ratings; goalkeepers are removed, so these are dropped too.
GOALKEEPING = (
    "goalkeeping_diving",
    "goalkeeping_handling",
    "goalkeeping_kicking",
    "goalkeeping_positioning",
    "goalkeeping_reflexes",
    "goalkeeping_speed",
)

# All 43 named ratings of a raw row: features, then the other ratings.
RAW_RATINGS = FEATURES + NON_DISCRIMINATIVE + GOALKEEPING

UNUSED_RATINGS = GOALKEEPING + NON_DISCRIMINATIVE

# First position code -> class.  Any other code is "Undefined".
POSITION_CLASSES = {
    "Defender": ("CB", "RB", "LB", "RWB", "LWB"),
    "Midfielder": ("CM", "CDM", "CAM", "RM", "LM"),
    "Forward": ("ST", "CF", "RF", "LF", "RW", "LW"),
}
UNDEFINED_CLASS = "Undefined"
GOALKEEPER_CODE = "GK"

# Salt of the reproducible 67/33 train/test split.
SPLIT_SALT = "24"
TRAIN_PERCENT = 67

# Salt and target size of exact class balancing.
BALANCE_SALT = "bal"
BALANCE_ROWS = 1_500_000

# Nearest-neighbour vote size.
KNN_K = 3

# Model settings.  maxBins 128 keeps ratings of 0 to 99 in separate bins.  For the
# single trees a larger node-statistics budget and cached node ids cut the
# number of passes over the rows without changing the tree.
DECISION_TREE = {"impurity": "entropy", "maxDepth": 15, "maxBins": 128, "seed": 24, "maxMemoryInMB": 1024, "cacheNodeIds": True}
DECISION_TREE_SHALLOW = {"impurity": "entropy", "maxDepth": 7, "maxBins": 128, "seed": 24, "maxMemoryInMB": 1024, "cacheNodeIds": True}
RANDOM_FOREST = {"impurity": "gini", "numTrees": 10, "maxDepth": 5, "maxBins": 128, "seed": 24}
RANDOM_FOREST_LARGE = {
    "impurity": "gini",
    "numTrees": 100,
    "maxDepth": 7,
    "featureSubsetStrategy": "sqrt",
    "maxBins": 128,
    "seed": 0,
}
