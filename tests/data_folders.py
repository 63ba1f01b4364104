"""Folders of test tables, by scale, under the folder that TEST_DATA_DIR names."""

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
