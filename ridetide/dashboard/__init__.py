"""Dashboard datasets. Rendering is left to whichever tool reads the materialized panels."""
