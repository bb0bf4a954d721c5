"""Label images and video frames on Spark: embed, train, evaluate, compare and score."""

__version__ = "0.1.0"
