"""Vehicle positions and movement along trips."""
