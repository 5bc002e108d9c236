"""Operators for preparing language-model training data.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to a folder of tables. The rest of the library does not depend on this
package.
"""
