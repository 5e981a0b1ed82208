"""PySpark warehouse loads and turnover analytics for a money-transfer company."""

__version__ = "0.1.0"
