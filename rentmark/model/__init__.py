"""The corrections model: boosted trees that learn the ratio of an object's rent to an analog's."""
