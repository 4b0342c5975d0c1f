"""The three alert detectors, implemented as DataFrame transforms over complete position reports."""
