"""Operators for preparing large text collections for language-model training.

Each module holds one operator as a function of DataFrames and one job that
applies it to a folder of tables. Nothing else in the library imports this
package.
"""
