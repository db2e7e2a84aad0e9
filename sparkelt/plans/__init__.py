"""Models and pipelines built from the sources, functions and operators."""
