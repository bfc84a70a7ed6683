"""Relational operators of the turnover analyses: DataFrame in, DataFrame out."""
