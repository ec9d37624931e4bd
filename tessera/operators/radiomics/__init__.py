"""Image features of tumour regions as distributed aggregations.

Instead of one feature-library call per subject on a whole volume, every
family is computed for all subjects at once from the region-of-interest
(ROI) voxel table ``(subject, k, r, c, intensity, level)``.  Texture
families start from one of three relations: what voxels see in their 26
neighbours (blocks of slices), runs (sheets of image rows) and zones (connected
components by label propagation).  Only per-subject matrices, bounded by the number of grey
levels, are turned into numbers with numpy.
"""
