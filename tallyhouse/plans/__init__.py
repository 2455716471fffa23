"""The bank's data marts, reports and analyses, implemented as DataFrame transformations."""
