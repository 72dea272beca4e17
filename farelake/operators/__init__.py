"""Generic DataFrame operators that are independent of the ride schema and stay exact under heavy key skew."""
