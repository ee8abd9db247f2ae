"""Names and defaults shared by every job.

The image store keeps one folder per split and one sub-folder per class:
``<root>/<split>/<class>/<file>``. The defaults below describe the store the
bundled tables were scanned from; every job takes them as parameters.
"""

# Store layout: image root, the split names, and the object-store bucket prefix.
DEFAULT_IMAGE_ROOT = "s3a://img-lake-q7/fruit-dataset/fruit-images"
DEFAULT_BUCKET_URI = "s3a://img-lake-q7/"
TRAINING = "Training"
TEST = "Test"

# Case-sensitive name filter the image listing applies.
IMAGE_GLOB = "*.jpg"

# Backbone and reduction shapes: model input side, feature width, kept components.
INPUT_SIZE = 224
FEATURE_DIM = 1280
N_COMPONENTS = 50

# Model tags of the two backbone versions whose vectors are compared.
OLD_MODEL_TAG = "backbone-a0"
NEW_MODEL_TAG = "backbone-a1"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
