"""Jobs for standing orders and monthly targets."""
