"""Review sentiment classification on Spark with text features and a three-model voting ensemble."""

__version__ = "0.1.0"
